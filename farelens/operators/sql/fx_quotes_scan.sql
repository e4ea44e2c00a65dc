SELECT run_date, quote_ts, substr(ticker, 1, 3) AS currency, close
FROM fx_quotes WHERE ticker IN ('TRYUSD=X', 'EURUSD=X', 'GBPUSD=X')
