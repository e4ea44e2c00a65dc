WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), p AS (
  SELECT origin, destination, count(*) AS n_rows, max(CAST(fetched_at AS DATE)) AS last_fetch_date
  FROM fares GROUP BY ALL
)
SELECT c.origin, c.destination, c.region, coalesce(p.n_rows, 0) AS n_rows, p.last_fetch_date,
       CAST(date_diff('day', p.last_fetch_date, (SELECT max(CAST(fetched_at AS DATE)) FROM fares)) AS INT) AS days_stale
FROM cat c LEFT JOIN p ON p.origin = c.origin AND p.destination = c.destination
