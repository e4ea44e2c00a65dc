WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), m AS (
  SELECT origin, destination, days_ahead,
         sum(price_total::DECIMAL(18,2))::DOUBLE / count(price_total) AS avg_fare
  FROM fares GROUP BY ALL
)
SELECT m.origin, m.destination, m.days_ahead, m.avg_fare, c.distance_km,
       CASE WHEN c.distance_km > 0 THEN m.avg_fare / c.distance_km END AS yield_per_km
FROM m LEFT JOIN cat c ON c.origin = m.origin AND c.destination = m.destination
