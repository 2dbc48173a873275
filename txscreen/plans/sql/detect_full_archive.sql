-- Five-rule alerts on the archive, stamped with the back-test clock.
WITH {archive_evaluated}
SELECT transaction_id, user_id, amount, country, "timestamp", event_time, reasons,
    TIMESTAMP '2026-03-01 00:00:00' AS detected_at
FROM evaluated
WHERE len(reasons) > 0
