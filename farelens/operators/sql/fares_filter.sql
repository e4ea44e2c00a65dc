WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), e AS (
  SELECT f.id, CAST(f.fetched_at AS DATE) AS fetch_date, f.origin || '→' || f.destination AS route,
         coalesce(c.region, 'Unknown') AS region, f.days_ahead, f.price_total
  FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
)
SELECT * FROM e WHERE days_ahead = 30 AND region = 'Europe'
