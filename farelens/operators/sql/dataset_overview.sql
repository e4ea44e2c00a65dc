SELECT count(*) AS n_records,
       count(DISTINCT (origin, destination)) AS n_routes,
       count(DISTINCT CAST(fetched_at AS DATE)) AS n_obs_days,
       max(fetched_at) AS last_fetch
FROM fares
