WITH r AS (SELECT DISTINCT origin || '→' || destination AS route FROM fares)
SELECT route, row_number() OVER (ORDER BY route) <= 4 AS is_default FROM r
