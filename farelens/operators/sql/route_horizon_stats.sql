WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
)
SELECT coalesce(c.region, 'Unknown') AS region, f.origin, f.destination, f.days_ahead,
       round_even(sum(f.price_total::DECIMAL(18,2))::DOUBLE / count(f.price_total), 0) AS avg_fare,
       round_even(min(f.price_total), 0) AS min_fare,
       round_even(max(f.price_total), 0) AS max_fare,
       count(f.price_total) AS n
FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
GROUP BY ALL
