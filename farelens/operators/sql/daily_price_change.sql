WITH d AS (
  SELECT origin, destination, days_ahead, CAST(fetched_at AS DATE) AS fetch_date,
         sum(price_total::DECIMAL(18,2))::DOUBLE / count(price_total) AS avg_fare
  FROM fares GROUP BY ALL
), p AS (
  SELECT *, lag(fetch_date) OVER w AS prev_date, lag(avg_fare) OVER w AS prev_avg
  FROM d WINDOW w AS (PARTITION BY origin, destination, days_ahead ORDER BY fetch_date)
)
SELECT *, CASE WHEN prev_avg <> 0 THEN (avg_fare - prev_avg) / prev_avg * 100 END AS change_pct FROM p
