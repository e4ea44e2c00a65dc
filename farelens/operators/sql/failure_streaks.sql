WITH r AS (
  SELECT route, days_ahead, id, fetched_at, coalesce(status = 'success', false) AS ok,
         sum(CASE WHEN coalesce(status = 'success', false) THEN 1 ELSE 0 END)
           OVER (PARTITION BY route, days_ahead ORDER BY id ROWS UNBOUNDED PRECEDING) AS seen
  FROM fetch_log
), runs AS (
  SELECT route, days_ahead, seen, count(*) FILTER (WHERE NOT ok) AS fails FROM r GROUP BY ALL
), last_seen AS (
  SELECT route, days_ahead, max(seen) AS total_ok FROM r GROUP BY ALL
)
SELECT g.route, g.days_ahead, g.n_rows,
       CAST(coalesce((SELECT fails FROM runs x WHERE x.route = g.route AND x.days_ahead = g.days_ahead AND x.seen = l.total_ok), 0) AS BIGINT) AS current_streak,
       CAST((SELECT max(fails) FROM runs x WHERE x.route = g.route AND x.days_ahead = g.days_ahead) AS BIGINT) AS longest_streak,
       g.last_success_at
FROM (
  SELECT route, days_ahead, count(*) AS n_rows, arg_max(fetched_at, id) FILTER (WHERE ok) AS last_success_at
  FROM r GROUP BY ALL
) g JOIN last_seen l ON l.route = g.route AND l.days_ahead = g.days_ahead
