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
), win AS (
  SELECT r.request_id, min(v.mode_rank) AS wr
  FROM req r LEFT JOIN verdicts v ON v.request_id = r.request_id AND v.error IS NULL AND v.verdict = 'ok'
  GROUP BY r.request_id
), decided AS (
  SELECT r.*, w.wr, r.attempts[w.wr + 1].mode AS wmode,
         (SELECT count(*) FROM verdicts v WHERE v.request_id = r.request_id AND v.mode_rank = w.wr AND v.verdict = 'ok') AS n_ok
  FROM req r JOIN win w ON w.request_id = r.request_id
), d AS (SELECT DISTINCT run_date FROM search_responses),
c AS (SELECT currency, fb::DOUBLE AS fb FROM (VALUES ('TRY', 0.0274), ('EUR', 1.08), ('GBP', 1.27)) t(currency, fb)),
q AS (
  SELECT run_date, substr(ticker, 1, 3) AS currency, quote_ts, close
  FROM fx_quotes WHERE ticker IN ('TRYUSD=X', 'EURUSD=X', 'GBPUSD=X')
),
l AS (SELECT run_date, currency, max(quote_ts) AS mts FROM q GROUP BY ALL),
v AS (
  SELECT q.run_date, q.currency, max(CASE WHEN close > 0 AND NOT isnan(close) THEN close END) AS live
  FROM q JOIN l ON q.run_date = l.run_date AND q.currency = l.currency AND q.quote_ts = l.mts
  GROUP BY ALL
), rates AS (
  SELECT d.run_date, c.currency, coalesce(v.live, c.fb) AS rate
  FROM d CROSS JOIN c LEFT JOIN v ON v.run_date = d.run_date AND v.currency = c.currency
  UNION ALL
  SELECT run_date, 'USD', 1.0 FROM d
)
SELECT o.request_id, CAST(o.pos AS INT) AS pos, o.fetched_at, o.origin, o.destination, o.departure_date, o.days_ahead,
       coalesce(o.fl.name, '') AS airline,
       printf('%.2f', o.amount * coalesce(r.rate, 1.0))::DOUBLE AS price_total,
       printf('%.2f', o.amount * coalesce(r.rate, 1.0))::DOUBLE AS price_base,
       'USD' AS currency, coalesce(o.fl.duration, '') AS duration,
       CASE WHEN o.fl.stops IS NULL THEN 0
            WHEN regexp_full_match(trim(o.fl.stops), '[+-]?[0-9]{1,9}') THEN CAST(trim(o.fl.stops) AS INT) END AS stops
FROM verdicts o JOIN decided w ON w.request_id = o.request_id AND w.wr = o.mode_rank
LEFT JOIN rates r ON r.run_date = o.run_date AND r.currency = o.src_currency
WHERE o.verdict = 'ok'
