SELECT min(id) AS min_id, count(*) AS n_copies, fetched_at, origin, destination, days_ahead
FROM fares
GROUP BY fetched_at, origin, destination, departure_date, days_ahead, airline, price_total,
         price_base, currency, duration, stops, raw_offer
HAVING count(*) > 1
