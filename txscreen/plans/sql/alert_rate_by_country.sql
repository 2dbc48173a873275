-- Per country and event date: rows, alerts and alert rate.
WITH {archive_evaluated}
SELECT country, CAST(event_time AS DATE) AS event_date, count(*) AS transactions,
    count(*) FILTER (WHERE len(reasons) > 0) AS alerts,
    count(*) FILTER (WHERE len(reasons) > 0) / count(*) AS alert_rate
FROM evaluated
GROUP BY ALL
