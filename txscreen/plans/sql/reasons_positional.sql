-- Three positional reason slots per archive row.
SELECT transaction_id, user_id, amount, country, "timestamp",
    [
        CASE WHEN NOT isnan(amount) AND amount >= 5000 THEN 'HIGH_VALUE' END,
        CASE WHEN country IN ('XX', 'YY', 'ZZ') THEN 'RISK_COUNTRY' END,
        CASE WHEN isfinite(amount) AND amount > 3000 AND trunc(amount) <= 2147483647
                  AND CASE WHEN isfinite(amount) THEN CAST(trunc(amount) AS BIGINT) % 1000 = 0 END THEN 'ROUND_AMOUNT' END
    ] AS reasons
FROM tx_archive
