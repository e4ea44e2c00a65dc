WITH s AS (
  SELECT CAST(fetched_at AS DATE) AS day, origin || '-' || destination AS route, days_ahead, count(*) AS saved
  FROM fares GROUP BY ALL
), l AS (
  SELECT CAST(fetched_at AS DATE) AS day, route, days_ahead, CAST(sum(coalesce(n_records, 0)) AS BIGINT) AS logged
  FROM fetch_log WHERE status = 'success' GROUP BY ALL
)
SELECT coalesce(s.day, l.day) AS day, coalesce(s.route, l.route) AS route, coalesce(s.days_ahead, l.days_ahead) AS days_ahead,
       coalesce(saved, 0) AS saved, coalesce(logged, 0) AS logged, coalesce(saved, 0) - coalesce(logged, 0) AS diff
FROM s FULL OUTER JOIN l ON s.day = l.day AND s.route = l.route AND s.days_ahead = l.days_ahead
WHERE coalesce(saved, 0) <> coalesce(logged, 0)
