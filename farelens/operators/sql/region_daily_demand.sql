WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), e AS (
  SELECT f.*, coalesce(c.region, 'Unknown') AS region
  FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
  WHERE f.days_ahead IN (7, 30)
), m AS (
  SELECT CAST(fetched_at AS DATE) AS fetch_date, region,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 7)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 7) AS avg_t7,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 30)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 30) AS avg_t30
  FROM e GROUP BY ALL
), d AS (
  SELECT *, CASE WHEN avg_t7 <> 0 AND avg_t30 <> 0 THEN (avg_t7 - avg_t30) / avg_t30 * 100 END AS delta_pct FROM m
)
SELECT fetch_date, region, avg_t7, avg_t30, delta_pct,
       CASE WHEN delta_pct > 3 THEN 'Strong' WHEN delta_pct < -3 THEN 'Weak' WHEN delta_pct IS NOT NULL THEN 'Neutral' END AS demand
FROM d
