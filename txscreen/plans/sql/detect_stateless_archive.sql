-- Three-rule alerts on the archive, stamped with the back-test clock (milliseconds).
WITH flags AS (
    SELECT *,
        coalesce(NOT isnan(amount) AND amount >= 5000, false) AS hv,
        coalesce(country IN ('XX', 'YY', 'ZZ'), false) AS rc,
        coalesce(isfinite(amount) AND amount > 3000 AND trunc(amount) <= 2147483647
                 AND CASE WHEN isfinite(amount) THEN CAST(trunc(amount) AS BIGINT) % 1000 = 0 END, false) AS ra
    FROM tx_archive
)
SELECT transaction_id, user_id, amount, country, "timestamp",
    [CASE WHEN hv THEN 'HIGH_VALUE' END, CASE WHEN rc THEN 'RISK_COUNTRY' END, CASE WHEN ra THEN 'ROUND_AMOUNT' END] AS reasons,
    TIMESTAMP '2026-03-01 00:00:00.000' AS detected_at
FROM flags
WHERE hv OR rc OR ra
