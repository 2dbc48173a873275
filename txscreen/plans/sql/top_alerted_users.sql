-- The 100 users with most five-rule alerts, ties by user id.
WITH {archive_evaluated},
per_user AS (
    SELECT user_id, count(*) FILTER (WHERE len(reasons) > 0) AS alerts, count(*) AS transactions
    FROM evaluated WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, user_id) AS INTEGER) AS rank, user_id, alerts, transactions
FROM per_user WHERE alerts > 0
ORDER BY alerts DESC, user_id
LIMIT 100
