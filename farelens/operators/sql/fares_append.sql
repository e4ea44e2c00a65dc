SELECT id, fetched_at, origin, destination, departure_date, days_ahead, airline,
       price_total, price_base, currency, duration, stops, raw_offer
FROM fares
