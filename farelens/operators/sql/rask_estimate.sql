WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), m AS (
  SELECT origin, destination, days_ahead, CAST(date_trunc('month', departure_date) AS DATE) AS month,
         sum(price_total::DECIMAL(18,2))::DOUBLE / count(price_total) AS avg_fare
  FROM fares GROUP BY ALL
), y AS (
  SELECT m.*, c.distance_km, CASE WHEN c.distance_km > 0 THEN m.avg_fare / c.distance_km END AS yield_per_km
  FROM m LEFT JOIN cat c ON c.origin = m.origin AND c.destination = m.destination
)
SELECT y.origin, y.destination, y.days_ahead, y.month, y.avg_fare, y.distance_km, y.yield_per_km,
       CASE WHEN NOT isnan(l.load_factor) THEN l.load_factor END AS load_factor,
       y.yield_per_km * CASE WHEN NOT isnan(l.load_factor) THEN l.load_factor END AS rask
FROM y LEFT JOIN load_factors l ON l.month = y.month
