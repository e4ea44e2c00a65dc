WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), e AS (
  SELECT f.*, coalesce(c.region, 'Unknown') AS region
  FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
), s AS (
  SELECT region,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 7)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 7) AS avg_t7,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 30)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 30) AS avg_t30
  FROM e GROUP BY region
), d AS (
  SELECT r.region,
         coalesce(CASE WHEN avg_t7 <> 0 AND avg_t30 <> 0 THEN (avg_t7 - avg_t30) / avg_t30 * 100 END, 0.0) AS delta_pct
  FROM (SELECT DISTINCT region FROM cat) r LEFT JOIN s ON s.region = r.region
)
SELECT CAST(row_number() OVER (ORDER BY delta_pct, region) AS INT) AS rank, region, delta_pct,
       CASE WHEN delta_pct > 3 THEN 'Strong' WHEN delta_pct < -3 THEN 'Weak' ELSE 'Neutral' END AS demand
FROM d
