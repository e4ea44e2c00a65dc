WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), e AS (
  SELECT f.*, CAST(f.fetched_at AS DATE) AS fetch_date, coalesce(c.region, 'Unknown') AS region
  FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
)
SELECT fetch_date, region, days_ahead, 'T+' || days_ahead AS horizon,
       sum(price_total::DECIMAL(18,2))::DOUBLE / count(price_total) AS avg_fare
FROM e WHERE fetch_date = (SELECT max(fetch_date) FROM e)
GROUP BY ALL
