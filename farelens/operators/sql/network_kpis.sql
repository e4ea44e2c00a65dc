WITH m AS (
  SELECT
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 7)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 7) AS avg_t7,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 30)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 30) AS avg_t30,
    sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 90)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 90) AS avg_t90
  FROM fares
), d AS (
  SELECT *, CASE WHEN avg_t30 = 0 THEN 0.0 ELSE (avg_t7 - avg_t30) / avg_t30 * 100 END AS delta_pct FROM m
)
SELECT avg_t7, avg_t30, avg_t90, delta_pct,
       CASE WHEN delta_pct > 3 THEN 'Strong' WHEN delta_pct < -3 THEN 'Weak' ELSE 'Neutral' END AS demand,
       CASE WHEN delta_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM d
