WITH d AS (SELECT DISTINCT run_date FROM search_responses),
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
)
SELECT d.run_date, c.currency, coalesce(v.live, c.fb) AS rate,
       CASE WHEN v.live IS NOT NULL THEN 'live' ELSE 'fallback' END AS source
FROM d CROSS JOIN c LEFT JOIN v ON v.run_date = d.run_date AND v.currency = c.currency
UNION ALL
SELECT run_date, 'USD', 1.0, 'fixed' FROM d
