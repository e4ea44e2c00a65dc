WITH r AS (
  SELECT *, max(route_order) OVER (PARTITION BY origin, destination) AS newest FROM routes
)
SELECT route_order, 'superseded' AS issue, origin, destination FROM r WHERE newest > route_order
UNION ALL
SELECT route_order, 'no_distance', origin, destination FROM r WHERE distance_km IS NULL OR distance_km <= 0
UNION ALL
SELECT route_order, 'label_spaces', origin, destination FROM r
WHERE regexp_matches(label, '^[\t\n\x0B\f\r\x{85}\p{Z}]|[\t\n\x0B\f\r\x{85}\p{Z}]$')
