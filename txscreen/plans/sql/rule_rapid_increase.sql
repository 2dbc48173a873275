-- RAPID_INCREASE for every evaluable archive row.
WITH {archive_evaluated}
SELECT transaction_id, user_id, amount, country, "timestamp", event_time,
    list_contains(reasons, 'RAPID_INCREASE') AS flag
FROM evaluated
