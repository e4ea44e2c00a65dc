WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), f AS (SELECT *, CAST(fetched_at AS DATE) AS fetch_date FROM fares),
l AS (
  SELECT origin, destination, days_ahead, max(fetch_date) AS latest_date FROM f GROUP BY ALL
), s AS (
  SELECT l.origin, l.destination, l.days_ahead, l.latest_date,
         sum(f.price_total::DECIMAL(18,2))::DOUBLE / count(f.price_total) AS avg_fare,
         min(f.price_total) AS min_fare, count(f.price_total) AS n
  FROM l JOIN f ON f.origin = l.origin AND f.destination = l.destination AND f.days_ahead = l.days_ahead
             AND f.fetch_date = l.latest_date
  GROUP BY ALL
)
SELECT s.origin, s.destination, s.days_ahead, coalesce(c.region, 'Unknown') AS region,
       latest_date, avg_fare, min_fare, n
FROM s LEFT JOIN cat c ON c.origin = s.origin AND c.destination = s.destination
