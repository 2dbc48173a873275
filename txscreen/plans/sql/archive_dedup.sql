-- Distinct archive rows and their number of copies.
SELECT transaction_id, user_id, amount, country, "timestamp", count(*) AS copies
FROM tx_archive
GROUP BY ALL
