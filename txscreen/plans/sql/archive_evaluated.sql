-- Common table expressions: every archive row numbered (rid), its event time
-- when the timestamp text is ISO-8601, and for evaluable rows the five-rule
-- reasons, with velocity as a correlated count and the rising-amount history
-- as four lag columns.
src AS (
    SELECT *, row_number() OVER () AS rid FROM tx_archive
),
parsed AS (
    SELECT *,
        regexp_full_match(coalesce("timestamp", ''), '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AS iso,
        regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$',
                       ['d', 'c', 'f', 'z']) AS p
    FROM src
),
timed AS (
    SELECT rid, transaction_id, user_id, amount, country, "timestamp",
        CASE WHEN iso THEN
            try_strptime(p.d || ' ' || p.c, '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(coalesce(nullif(rpad(substr(p.f, 2), 6, '0'), ''), '0') AS BIGINT))
              - CASE WHEN p.z IN ('', 'Z') THEN INTERVAL 0 MINUTE
                     ELSE (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                          * (to_minutes(CAST(substr(p.z, 2, 2) AS BIGINT) * 60 + CAST(substr(p.z, 5, 2) AS BIGINT)))
                END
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
),
hist AS (
    SELECT r.*,
        (SELECT count(*) FROM ok s
          WHERE s.user_id IS NOT DISTINCT FROM r.user_id AND s.rn <= r.rn
            AND s.event_time > r.event_time - INTERVAL 5 MINUTE) AS trailing_count,
        list_filter([
            lag(coalesce(amount, 0), 4) OVER w, lag(coalesce(amount, 0), 3) OVER w,
            lag(coalesce(amount, 0), 2) OVER w, lag(coalesce(amount, 0), 1) OVER w, coalesce(amount, 0)
        ], lambda x: x IS NOT NULL) AS h
    FROM ok r
    WINDOW w AS (PARTITION BY user_id ORDER BY rn)
),
evaluated AS (
    SELECT rid, transaction_id, user_id, amount, country, "timestamp", event_time, trailing_count,
        list_filter([
            CASE WHEN coalesce(amount, 0) >= 5000 THEN 'HIGH_VALUE' END,
            CASE WHEN trailing_count > 5 THEN 'HIGH_VELOCITY' END,
            CASE WHEN country IN ('XX', 'YY', 'ZZ') THEN 'RISK_COUNTRY' END,
            CASE WHEN coalesce(amount, 0) > 3000 AND fmod(coalesce(amount, 0), 1000) = 0 THEN 'ROUND_AMOUNT' END,
            CASE WHEN len(h) >= 3
                  AND list_bool_and(list_transform(range(1, len(h)), lambda i: h[i] < h[i + 1]))
                  AND coalesce(amount, 0) > list_reduce(h[1:len(h) - 1], lambda a, b: a + b) / (len(h) - 1) * 2
                 THEN 'RAPID_INCREASE' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM hist
)
