SELECT CAST(fetched_at AS DATE) AS fetch_date, origin, destination, days_ahead,
       count(DISTINCT fetched_at) AS n_collections, count(*) AS n_rows,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM fares GROUP BY ALL HAVING count(DISTINCT fetched_at) > 1
