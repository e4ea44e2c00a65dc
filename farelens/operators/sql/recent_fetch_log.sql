SELECT id, fetched_at, route, days_ahead, status, n_records, message
FROM fetch_log ORDER BY id DESC LIMIT 100
