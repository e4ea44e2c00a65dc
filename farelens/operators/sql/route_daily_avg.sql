WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), e AS (
  SELECT f.*, CAST(f.fetched_at AS DATE) AS fetch_date, coalesce(c.region, 'Unknown') AS region,
         f.origin || '→' || f.destination AS route
  FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
), chosen AS (
  SELECT DISTINCT route FROM e ORDER BY route LIMIT 4
)
SELECT fetch_date, route, region,
       sum(price_total::DECIMAL(18,2))::DOUBLE / count(price_total) AS avg_fare
FROM e WHERE days_ahead = 30 AND route IN (SELECT route FROM chosen)
GROUP BY ALL
