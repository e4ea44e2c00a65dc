WITH copies AS (
  SELECT *, regexp_replace(raw_offer, 'NaN', 'null', 'g') AS doc,
         min(id) OVER (PARTITION BY fetched_at, origin, destination, departure_date, days_ahead, airline, price_total,
                                    price_base, currency, duration, stops, raw_offer) AS first_id
  FROM fares
), read AS (
  SELECT *, json_valid(doc) AND json_type(doc) = 'OBJECT' AS readable,
         CASE WHEN json_valid(doc) AND json_type(doc, '$.price_usd') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(doc, '$.price_usd') AS DOUBLE) END AS copied
  FROM copies
), judged AS (
  SELECT *, CASE WHEN id > first_id THEN 'repeat' WHEN price_total IS NULL THEN 'unpriced'
                 WHEN readable AND copied IS DISTINCT FROM price_total THEN 'price_mismatch' END AS fault
  FROM read
), timed AS (
  SELECT *, max(fetched_at) FILTER (WHERE fault IS NULL)
              OVER (PARTITION BY origin, destination, departure_date, days_ahead) AS latest
  FROM judged
)
SELECT id, coalesce(fault, CASE WHEN latest > fetched_at THEN 'superseded' ELSE 'kept' END) AS verdict FROM timed
