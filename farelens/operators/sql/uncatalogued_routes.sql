SELECT origin, destination, count(*) AS n_rows, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM fares f
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.origin = f.origin AND r.destination = f.destination)
GROUP BY ALL
