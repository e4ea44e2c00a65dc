SELECT id, CAST(fetched_at AS DATE) AS fetch_date, origin || '→' || destination AS route
FROM fares
