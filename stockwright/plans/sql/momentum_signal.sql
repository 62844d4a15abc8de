WITH p AS (
  SELECT symbol, any_value(exchangeShortName) AS exchangeShortName,
         max(date) FILTER (WHERE date <= DATE '2025-12-31') AS start_date,
         arg_max(close, date) FILTER (WHERE date <= DATE '2025-12-31') AS start_close,
         max(date) FILTER (WHERE date <= DATE '2026-11-30') AS end_date,
         arg_max(close, date) FILTER (WHERE date <= DATE '2026-11-30') AS end_close
  FROM scoped_valid GROUP BY symbol),
m AS (SELECT *, CASE WHEN start_close > 0 THEN (end_close / start_close - 1) * 100 END AS momentum_pct FROM p)
SELECT *, CASE WHEN momentum_pct IS NOT NULL THEN row_number() OVER (
         PARTITION BY exchangeShortName, momentum_pct IS NULL ORDER BY momentum_pct DESC, symbol) END::INTEGER
         AS momentum_rank
FROM m
