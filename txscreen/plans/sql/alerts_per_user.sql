-- Per user: evaluated rows, alerts, hits per rule, first and last alert time.
WITH {archive_evaluated}
SELECT user_id,
    count(*) AS transactions,
    count(*) FILTER (WHERE len(reasons) > 0) AS alerts,
    count(*) FILTER (WHERE list_contains(reasons, 'HIGH_VALUE')) AS high_value,
    count(*) FILTER (WHERE list_contains(reasons, 'HIGH_VELOCITY')) AS high_velocity,
    count(*) FILTER (WHERE list_contains(reasons, 'RISK_COUNTRY')) AS risk_country,
    count(*) FILTER (WHERE list_contains(reasons, 'ROUND_AMOUNT')) AS round_amount,
    count(*) FILTER (WHERE list_contains(reasons, 'RAPID_INCREASE')) AS rapid_increase,
    min(event_time) FILTER (WHERE len(reasons) > 0) AS first_alert,
    max(event_time) FILTER (WHERE len(reasons) > 0) AS last_alert
FROM evaluated
GROUP BY user_id
