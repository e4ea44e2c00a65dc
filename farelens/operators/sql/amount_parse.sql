WITH req AS (
  SELECT DISTINCT ON (request_id) * FROM search_responses
), att AS (
  SELECT request_id, run_date, fetched_at, completed_at, origin, destination, departure_date, days_ahead,
         i AS mode_rank, attempts[i + 1] AS a
  FROM (SELECT *, unnest(range(coalesce(len(attempts), 0))) AS i FROM req)
), off AS (
  SELECT request_id, run_date, fetched_at, origin, destination, departure_date, days_ahead,
         mode_rank, a.mode AS mode, a.error AS error, pos, a.flights[pos + 1] AS fl
  FROM (SELECT *, unnest(range(least(coalesce(len(a.flights), 0), 10))) AS pos FROM att)
), parsed AS (
  SELECT *, fl.price AS price_raw,
         regexp_replace(fl.price, '^[\t\n\x0B\f\r\x{85}\p{Z}]+', '') AS lead_trimmed,
         regexp_replace(fl.price, '[^0-9.]', '', 'g') AS digits
  FROM off
), priced AS (
  SELECT *,
         CASE WHEN price_raw IS NULL THEN NULL
              WHEN starts_with(lead_trimmed, '$') THEN 'USD'
              WHEN regexp_matches(lead_trimmed, '^[A-Z]{3}') THEN substr(lead_trimmed, 1, 3)
              ELSE 'USD' END AS src_currency,
         CASE WHEN regexp_full_match(digits, '[0-9]*\.?[0-9]*') AND regexp_matches(digits, '[0-9]')
              THEN TRY_CAST(digits AS DOUBLE) END AS amount
  FROM parsed
), verdicts AS (
  SELECT *, CASE WHEN price_raw IS NULL THEN 'missing' WHEN amount IS NULL THEN 'unparseable' ELSE 'ok' END AS verdict
  FROM priced
)
SELECT request_id, CAST(mode_rank AS INT) AS mode_rank, CAST(pos AS INT) AS pos, price_raw, amount FROM verdicts
