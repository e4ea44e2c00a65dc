WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), e AS (
  SELECT f.*, coalesce(c.region, 'Unknown') AS region, f.origin || '→' || f.destination AS route
  FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
), s AS (
  SELECT region, route,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 7)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 7) AS avg_t7,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 30)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 30) AS avg_t30,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 90)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 90) AS avg_t90,
    min(price_total) FILTER (WHERE days_ahead = 7) AS min_t7,
    min(price_total) FILTER (WHERE days_ahead = 30) AS min_t30,
    min(price_total) FILTER (WHERE days_ahead = 90) AS min_t90
  FROM e WHERE region IN (SELECT region FROM cat) GROUP BY ALL
), d AS (
  SELECT *, CASE WHEN avg_t7 <> 0 AND avg_t30 <> 0 THEN (avg_t7 - avg_t30) / avg_t30 * 100 END AS delta_pct FROM s
)
SELECT region, route, avg_t7, avg_t30, avg_t90, min_t7, min_t30, min_t90,
       CASE WHEN delta_pct > 3 THEN 'Strong' WHEN delta_pct < -3 THEN 'Weak' WHEN delta_pct IS NOT NULL THEN 'Neutral' END AS demand,
       delta_pct
FROM d ORDER BY region, route
