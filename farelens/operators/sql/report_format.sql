WITH cat AS (
  SELECT * FROM routes
  QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
), s AS (
  SELECT coalesce(c.region, 'Unknown') AS region, f.origin, f.destination, f.days_ahead,
         round_even(sum(f.price_total::DECIMAL(18,2))::DOUBLE / count(f.price_total), 0) AS avg_fare
  FROM fares f LEFT JOIN cat c ON c.origin = f.origin AND c.destination = f.destination
  GROUP BY ALL
), p AS (
  SELECT region, origin, destination,
         max(avg_fare) FILTER (WHERE days_ahead = 7) AS avg_t7,
         max(avg_fare) FILTER (WHERE days_ahead = 30) AS avg_t30,
         max(avg_fare) FILTER (WHERE days_ahead = 90) AS avg_t90
  FROM s GROUP BY ALL
), d AS (
  SELECT *, CASE WHEN avg_t30 <> 0 THEN round_even((avg_t7 - avg_t30) / avg_t30 * 100 * 10, 0) / 10 END AS delta_pct
  FROM p WHERE coalesce(avg_t7, avg_t30, avg_t90) IS NOT NULL
)
SELECT region, origin, destination,
       coalesce('$' || printf('%.0f', avg_t7), '–') AS t7,
       coalesce('$' || printf('%.0f', avg_t30), '–') AS t30,
       coalesce('$' || printf('%.0f', avg_t90), '–') AS t90,
       coalesce(printf('%+.1f', delta_pct) || '%', '–') AS change
FROM d
