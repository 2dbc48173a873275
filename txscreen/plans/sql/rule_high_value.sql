-- HIGH_VALUE per archive row: a missing amount counts as 0, NaN never fires.
SELECT transaction_id, user_id, amount, country, "timestamp",
    coalesce(NOT isnan(coalesce(amount, 0)) AND coalesce(amount, 0) >= 5000, false) AS flag
FROM tx_archive
