WITH r AS (SELECT * FROM fetch_log ORDER BY id DESC LIMIT 100)
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'success') AS successful,
       count(*) FILTER (WHERE status = 'error') AS errors
FROM r
