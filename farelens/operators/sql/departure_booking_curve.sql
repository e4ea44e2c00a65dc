SELECT origin, destination, departure_date,
  sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 90)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 90) AS avg_t90,
  sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 30)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 30) AS avg_t30,
  sum(price_total::DECIMAL(18,2)) FILTER (WHERE days_ahead = 7)::DOUBLE / count(price_total) FILTER (WHERE days_ahead = 7) AS avg_t7,
  count(*) AS n_obs
FROM fares GROUP BY ALL
