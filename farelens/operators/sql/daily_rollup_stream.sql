SELECT CAST(fetched_at AS DATE) AS fetch_date, origin, destination, days_ahead,
       sum(price_total::DECIMAL(18,2))::DOUBLE AS sum_fare, count(price_total) AS n, count(*) AS n_rows,
       min(price_total) AS min_fare, max(price_total) AS max_fare
FROM fares GROUP BY ALL
