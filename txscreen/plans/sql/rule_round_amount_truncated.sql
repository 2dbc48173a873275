-- ROUND_AMOUNT, truncating form: the integer part must fit 32 bits and be a multiple of 1000.
SELECT transaction_id, user_id, amount, country, "timestamp",
    coalesce(
        isfinite(amount) AND amount > 3000 AND trunc(amount) <= 2147483647
        AND CASE WHEN isfinite(amount) THEN CAST(trunc(amount) AS BIGINT) % 1000 = 0 END,
        false
    ) AS flag
FROM tx_archive
