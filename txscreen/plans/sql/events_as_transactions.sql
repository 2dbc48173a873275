-- Transactions derived from events with the fixed adapter.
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
