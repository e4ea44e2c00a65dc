SELECT id, fetched_at, route, days_ahead, status, coalesce(n_records, 0) AS n_records, coalesce(message, '') AS message
FROM fetch_log
