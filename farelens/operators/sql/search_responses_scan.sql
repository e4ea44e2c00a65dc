WITH req AS (
  SELECT DISTINCT ON (request_id) * FROM search_responses
)
SELECT request_id, run_date, origin, destination, days_ahead, CAST(i AS INT) AS mode_rank,
       attempts[i + 1].mode AS mode, attempts[i + 1].error AS error,
       CAST(coalesce(len(attempts[i + 1].flights), 0) AS INT) AS n_flights
FROM (SELECT *, unnest(range(len(attempts))) AS i FROM req WHERE len(attempts) > 0)
UNION ALL
SELECT request_id, run_date, origin, destination, days_ahead, NULL, NULL, NULL, 0
FROM req WHERE coalesce(len(attempts), 0) = 0
