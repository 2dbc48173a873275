-- Rows reaching each high-value threshold and the alerts that would result.
WITH {archive_evaluated},
thresholds(threshold) AS (VALUES (1000.0), (2000.0), (3000.0), (5000.0), (10000.0), (20000.0))
SELECT CAST(t.threshold AS DOUBLE) AS threshold,
    count(*) FILTER (WHERE coalesce(e.amount, 0) >= t.threshold) AS high_value,
    count(*) FILTER (WHERE coalesce(e.amount, 0) >= t.threshold
                       OR len(list_filter(e.reasons, lambda x: x <> 'HIGH_VALUE')) > 0) AS alerts
FROM thresholds t CROSS JOIN evaluated e
GROUP BY t.threshold
