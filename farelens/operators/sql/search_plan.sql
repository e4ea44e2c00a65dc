WITH cat AS (
  SELECT *, row_number() OVER (ORDER BY route_order) - 1 AS route_number FROM (
    SELECT * FROM routes
    QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1)
), h AS (SELECT * FROM (VALUES (7, 0), (30, 1), (90, 2)) t(days_ahead, k))
SELECT d.run_date, CAST(c.route_number * 3 + h.k AS INT) AS request_seq, c.origin, c.destination, c.label,
       CAST(h.days_ahead AS INT) AS days_ahead, CAST(d.run_date + h.days_ahead AS DATE) AS departure_date
FROM (SELECT DISTINCT run_date FROM search_responses) d CROSS JOIN cat c CROSS JOIN h
