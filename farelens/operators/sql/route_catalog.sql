SELECT route_order, origin, destination, label, region, distance_km
FROM routes
QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY route_order DESC) = 1
