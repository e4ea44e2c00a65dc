WITH g AS (
  SELECT run_date, ticker, count(*) AS n_quotes,
         count(*) FILTER (WHERE close IS NULL) AS n_null,
         count(*) FILTER (WHERE isnan(close)) AS n_nan,
         count(*) FILTER (WHERE close <= 0) AS n_nonpositive,
         max(quote_ts) AS last_quote_ts
  FROM fx_quotes GROUP BY ALL
), u AS (
  SELECT run_date, ticker, count(*) AS n_distinct
  FROM (SELECT DISTINCT run_date, ticker, quote_ts, close FROM fx_quotes) GROUP BY ALL
), lv AS (
  SELECT q.run_date, q.ticker, bool_or(coalesce(q.close > 0 AND NOT isnan(q.close), false)) AS last_valid
  FROM fx_quotes q JOIN g ON g.run_date = q.run_date AND g.ticker = q.ticker AND q.quote_ts = g.last_quote_ts
  GROUP BY ALL
)
SELECT g.run_date, g.ticker, n_quotes, n_null, n_nan, n_nonpositive, n_quotes - n_distinct AS n_repeated,
       g.ticker IN ('TRYUSD=X', 'EURUSD=X', 'GBPUSD=X') AS used, last_quote_ts, coalesce(lv.last_valid, false) AS last_valid
FROM g JOIN u ON u.run_date = g.run_date AND u.ticker = g.ticker
LEFT JOIN lv ON lv.run_date = g.run_date AND lv.ticker = g.ticker
