WITH req AS (
  SELECT DISTINCT ON (request_id) *, date_diff('microsecond', fetched_at, completed_at) AS micros FROM search_responses
)
SELECT run_date, count(*) AS n_requests, count(*) FILTER (WHERE micros IS NULL) AS n_incomplete,
       sum(micros)::DOUBLE / 1e6 / count(micros) AS avg_seconds, max(micros) / 1e6 AS max_seconds,
       count(*) FILTER (WHERE micros > 3600000000) AS n_over_hour
FROM req GROUP BY run_date
