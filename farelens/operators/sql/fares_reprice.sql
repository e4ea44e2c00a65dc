WITH copies AS (
  SELECT *, regexp_replace(raw_offer, 'NaN', 'null', 'g') AS doc FROM fares
), texts AS (
  SELECT id, fetched_at, price_total AS old_price,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.price_raw') = 'VARCHAR'
              THEN json_extract_string(doc, '$.price_raw') END AS price_text
  FROM copies
), parsed AS (
  SELECT *, regexp_replace(price_text, '^[\t\n\x0B\f\r\x{85}\p{Z}]+', '') AS lead_trimmed,
         regexp_replace(price_text, '[^0-9.]', '', 'g') AS digits
  FROM texts
), priced AS (
  SELECT id, fetched_at, old_price, price_text,
         CASE WHEN regexp_matches(lead_trimmed, '^[A-Z]{3}') THEN substr(lead_trimmed, 1, 3) ELSE 'USD' END AS code,
         CASE WHEN regexp_full_match(digits, '[0-9]*\.?[0-9]*') AND regexp_matches(digits, '[0-9]')
              THEN TRY_CAST(digits AS DOUBLE) END AS amount
  FROM parsed
), closes AS (
  SELECT substr(ticker, 1, 3) AS code, quote_ts, max(close) AS close
  FROM fx_quotes WHERE ticker IN ('TRYUSD=X', 'EURUSD=X', 'GBPUSD=X') AND close > 0 AND NOT isnan(close)
  GROUP BY ALL
), rated AS (
  SELECT p.*, coalesce(c.close, CASE p.code WHEN 'TRY' THEN 0.0274 WHEN 'EUR' THEN 1.08 WHEN 'GBP' THEN 1.27 END, 1.0)::DOUBLE AS rate
  FROM priced p ASOF LEFT JOIN closes c ON c.code = p.code AND c.quote_ts <= p.fetched_at
)
SELECT id, CASE WHEN amount IS NOT NULL THEN price_text END AS price_raw,
       CASE WHEN amount IS NOT NULL THEN code END AS src_currency,
       CASE WHEN amount IS NOT NULL THEN rate END AS rate, old_price,
       CASE WHEN amount IS NOT NULL THEN printf('%.2f', amount * rate)::DOUBLE ELSE old_price END AS new_price
FROM rated
