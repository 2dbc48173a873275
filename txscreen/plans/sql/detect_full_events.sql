-- Five rules over the events-derived transactions, 24-hour velocity window.
-- Velocity is a correlated count; the rising-amount history is four lag columns.
WITH tx AS (
    SELECT
        'T' || lpad(CAST(event_id AS VARCHAR), 9, '0') AS transaction_id,
        'user_' || CAST(user_id AS VARCHAR) AS user_id,
        CASE
            WHEN event_id % 50 = 0 THEN CAST((event_id % 9 + 1) * 1000 AS DOUBLE)
            WHEN event_id % 50 = 1 THEN CAST((event_id % 9 + 1) * 1000 + 0.75 AS DOUBLE)
            ELSE round(value * 100) * 40 / 100
        END AS amount,
        CASE
            WHEN event_id % 97 < 3 THEN substr('XXYYZZ', CAST(event_id % 97 * 2 + 1 AS INTEGER), 2)
            ELSE substr('PTESFRDEUSBR', CAST(event_id % 6 * 2 + 1 AS INTEGER), 2)
        END AS country,
        strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS "timestamp",
        ts AS event_time
    FROM events
    WHERE ts IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, transaction_id) AS rn
    FROM tx
),
hist AS (
    SELECT t.*,
        (SELECT count(*) FROM ranked s
          WHERE s.user_id IS NOT DISTINCT FROM t.user_id
            AND s.rn <= t.rn
            AND s.event_time > t.event_time - INTERVAL 24 HOUR) AS trailing_count,
        list_filter([
            lag(coalesce(amount, 0), 4) OVER w, lag(coalesce(amount, 0), 3) OVER w,
            lag(coalesce(amount, 0), 2) OVER w, lag(coalesce(amount, 0), 1) OVER w, coalesce(amount, 0)
        ], lambda x: x IS NOT NULL) AS h
    FROM ranked t
    WINDOW w AS (PARTITION BY user_id ORDER BY rn)
),
flags AS (
    SELECT *,
        coalesce(amount, 0) >= 5000 AS hv,
        trailing_count > 5 AS vel,
        coalesce(country IN ('XX', 'YY', 'ZZ'), false) AS rc,
        coalesce(amount, 0) > 3000 AND coalesce(amount, 0) % 1000 = 0 AS ra,
        CASE WHEN len(h) >= 3 THEN
            list_bool_and(list_transform(range(1, len(h)), lambda i: h[i] < h[i + 1]))
            AND coalesce(amount, 0) > list_reduce(h[1:len(h) - 1], lambda a, b: a + b) / (len(h) - 1) * 2
        ELSE false END AS ri
    FROM hist
)
SELECT transaction_id, user_id, amount, country, "timestamp",
    list_filter([
        CASE WHEN hv THEN 'HIGH_VALUE' END, CASE WHEN vel THEN 'HIGH_VELOCITY' END,
        CASE WHEN rc THEN 'RISK_COUNTRY' END, CASE WHEN ra THEN 'ROUND_AMOUNT' END,
        CASE WHEN ri THEN 'RAPID_INCREASE' END
    ], lambda x: x IS NOT NULL) AS reasons
FROM flags
WHERE hv OR vel OR rc OR ra OR ri
