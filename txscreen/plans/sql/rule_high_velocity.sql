-- Trailing five-minute count per evaluable archive row (rank-based correlated count).
WITH parsed AS (
    SELECT *,
        regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$',
                       ['d', 'c', 'f', 'z']) AS p
    FROM tx_archive
    WHERE regexp_full_match("timestamp", '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
),
timed AS (
    SELECT transaction_id, user_id, amount, country, "timestamp",
        try_strptime(p.d || ' ' || p.c, '%Y-%m-%d %H:%M:%S')
          + to_microseconds(CAST(coalesce(nullif(rpad(substr(p.f, 2), 6, '0'), ''), '0') AS BIGINT))
          - CASE WHEN p.z IN ('', 'Z') THEN INTERVAL 0 MINUTE
                 ELSE (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                      * (to_minutes(CAST(substr(p.z, 2, 2) AS BIGINT) * 60 + CAST(substr(p.z, 5, 2) AS BIGINT)))
            END AS event_time
    FROM parsed
),
ok AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY event_time, transaction_id NULLS FIRST, amount NULLS FIRST, country NULLS FIRST, "timestamp" NULLS FIRST
    ) AS rn
    FROM timed
    WHERE event_time IS NOT NULL AND (amount IS NULL OR isfinite(amount))
)
SELECT r.transaction_id, r.user_id, r.amount, r.country, r."timestamp", r.event_time,
    (SELECT count(*) FROM ok s
      WHERE s.user_id IS NOT DISTINCT FROM r.user_id AND s.rn <= r.rn
        AND s.event_time > r.event_time - INTERVAL 5 MINUTE) AS trailing_count,
    (SELECT count(*) FROM ok s
      WHERE s.user_id IS NOT DISTINCT FROM r.user_id AND s.rn <= r.rn
        AND s.event_time > r.event_time - INTERVAL 5 MINUTE) > 5 AS flag
FROM ok r
