SELECT w.list_order, w.origin, w.destination, w.name, CAST(f.fetched_at AS DATE) AS fetch_date,
       round_even(sum(f.price_total::DECIMAL(18,2))::DOUBLE / count(f.price_total), 0) AS avg_fare,
       round_even(min(f.price_total), 0) AS min_fare
FROM fares f JOIN watchlist w ON w.origin = f.origin AND w.destination = f.destination
WHERE f.days_ahead = 30
GROUP BY ALL
ORDER BY list_order, fetch_date
