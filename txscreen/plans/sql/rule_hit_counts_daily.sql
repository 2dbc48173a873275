-- Per event date and label: evaluated rows, label hits and alerts.
WITH {archive_evaluated},
labels(label) AS (VALUES ('HIGH_VALUE'), ('HIGH_VELOCITY'), ('RISK_COUNTRY'), ('ROUND_AMOUNT'), ('RAPID_INCREASE'))
SELECT CAST(e.event_time AS DATE) AS event_date, l.label,
    count(*) AS evaluated,
    count(*) FILTER (WHERE list_contains(e.reasons, l.label)) AS hits,
    count(*) FILTER (WHERE len(e.reasons) > 0) AS alerts
FROM evaluated e CROSS JOIN labels l
GROUP BY ALL
