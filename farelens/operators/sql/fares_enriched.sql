WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
)
SELECT f.id, f.fetched_at, f.origin, f.destination, f.departure_date, f.days_ahead, f.airline,
       f.price_total, f.price_base, f.currency, f.duration, f.stops, f.raw_offer,
       CAST(f.fetched_at AS DATE) AS fetch_date, coalesce(c.region, 'Unknown') AS region,
       f.origin || '→' || f.destination AS route
FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
