SELECT 'fares' AS "table", count(*) AS n_rows FROM fares
UNION ALL
SELECT 'fetch_log', count(*) FROM fetch_log
