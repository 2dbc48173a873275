-- RISK_COUNTRY per archive row: exact, case-sensitive match.
SELECT transaction_id, user_id, amount, country, "timestamp",
    coalesce(country IN ('XX', 'YY', 'ZZ'), false) AS flag
FROM tx_archive
