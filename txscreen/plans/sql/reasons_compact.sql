-- Five-rule reasons for every evaluable archive row.
WITH {archive_evaluated}
SELECT transaction_id, user_id, amount, country, "timestamp", event_time, reasons FROM evaluated
