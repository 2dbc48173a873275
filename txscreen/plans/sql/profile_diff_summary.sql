-- Per label: archive rows where both detectors, or only one, produced it.
WITH {archive_evaluated},
both_profiles AS (
    SELECT s.rid, e.reasons AS reasons_full,
        [CASE WHEN NOT isnan(s.amount) AND s.amount >= 5000 THEN 'HIGH_VALUE' END,
         CASE WHEN s.country IN ('XX', 'YY', 'ZZ') THEN 'RISK_COUNTRY' END,
         CASE WHEN isfinite(s.amount) AND s.amount > 3000 AND trunc(s.amount) <= 2147483647
                   AND CASE WHEN isfinite(s.amount) THEN CAST(trunc(s.amount) AS BIGINT) % 1000 = 0 END
              THEN 'ROUND_AMOUNT' END] AS reasons_stateless
    FROM src s LEFT JOIN evaluated e ON e.rid = s.rid
),
labels(label) AS (VALUES ('HIGH_VALUE'), ('HIGH_VELOCITY'), ('RISK_COUNTRY'), ('ROUND_AMOUNT'), ('RAPID_INCREASE'))
SELECT l.label,
    count(*) FILTER (WHERE coalesce(list_contains(b.reasons_full, l.label), false)
                       AND coalesce(list_contains(b.reasons_stateless, l.label), false)) AS both,
    count(*) FILTER (WHERE coalesce(list_contains(b.reasons_full, l.label), false)
                       AND NOT coalesce(list_contains(b.reasons_stateless, l.label), false)) AS full_only,
    count(*) FILTER (WHERE NOT coalesce(list_contains(b.reasons_full, l.label), false)
                       AND coalesce(list_contains(b.reasons_stateless, l.label), false)) AS stateless_only
FROM labels l CROSS JOIN both_profiles b
GROUP BY l.label
