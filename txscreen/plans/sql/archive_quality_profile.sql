-- One-row profile of the archive's defects.
WITH {archive_evaluated}
SELECT
    count(*) AS rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, user_id, amount, country, "timestamp" FROM tx_archive)) AS repeated_rows,
    count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE country IS NULL) AS null_country,
    count(*) FILTER (WHERE amount IS NOT NULL AND NOT isfinite(amount)) AS non_finite_amount,
    count(*) FILTER (WHERE amount < 0) AS negative_amount,
    count(*) FILTER (WHERE amount = 0) AS zero_amount,
    count(*) FILTER (WHERE event_time IS NULL) AS bad_timestamp,
    count(*) FILTER (WHERE event_time IS NULL OR (amount IS NOT NULL AND NOT isfinite(amount))) AS rejected,
    (SELECT count(*) FROM (SELECT transaction_id FROM tx_archive WHERE transaction_id IS NOT NULL
                           GROUP BY transaction_id HAVING count(*) > 1)) AS repeated_ids
FROM timed
