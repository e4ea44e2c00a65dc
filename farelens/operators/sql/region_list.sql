WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
)
SELECT DISTINCT 'catalog' AS source, region FROM cat
UNION
SELECT DISTINCT 'observed' AS source, coalesce(c.region, 'Unknown') AS region
FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
