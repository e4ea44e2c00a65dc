SELECT CAST(fetched_at AS DATE) AS log_date, route, count(*) AS total,
       count(*) FILTER (WHERE status = 'success') AS successful,
       count(*) FILTER (WHERE status = 'error') AS errors,
       CAST(sum(coalesce(n_records, 0)) AS BIGINT) AS saved
FROM fetch_log GROUP BY ALL
