WITH f AS (SELECT *, CAST(fetched_at AS DATE) AS fetch_date FROM fares),
l AS (SELECT origin, destination, days_ahead, max(fetch_date) AS fetch_date FROM f GROUP BY ALL),
r AS (
  SELECT f.origin, f.destination, f.days_ahead, f.fetch_date, f.id, f.airline, f.price_total,
         row_number() OVER (PARTITION BY f.origin, f.destination, f.days_ahead ORDER BY f.price_total, f.id) AS rank
  FROM f JOIN l USING (origin, destination, days_ahead, fetch_date)
  WHERE f.price_total IS NOT NULL
)
SELECT origin, destination, days_ahead, CAST(rank AS INT) AS rank, fetch_date, id, airline, price_total
FROM r WHERE rank <= 3
