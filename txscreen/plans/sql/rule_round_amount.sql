-- ROUND_AMOUNT, exact form: above 3000 and an exact multiple of 1000.
SELECT transaction_id, user_id, amount, country, "timestamp",
    coalesce(isfinite(coalesce(amount, 0)) AND coalesce(amount, 0) > 3000 AND fmod(coalesce(amount, 0), 1000) = 0, false) AS flag
FROM tx_archive
