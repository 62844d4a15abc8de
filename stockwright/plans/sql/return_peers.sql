WITH r AS (
  SELECT d.symbol, u.exchangeShortName AS exchange, d.date, d.daily_return AS x
  FROM daily_returns d JOIN exchange_universe u ON d.symbol = u.symbol
  WHERE d.date > DATE '2021-12-31' AND d.date <= DATE '2026-12-31'),
pairs AS (
  SELECT a.symbol, a.exchange, b.symbol AS peer, count(*) AS common_days, round(corr(a.x, b.x), 8) AS correlation
  FROM r a JOIN r b ON a.exchange = b.exchange AND a.date = b.date AND a.symbol <> b.symbol
  GROUP BY ALL HAVING count(*) >= 250 AND max(a.x) - min(a.x) > 1e-9 AND max(b.x) - min(b.x) > 1e-9),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS rank FROM pairs)
SELECT symbol, exchange, rank::INTEGER AS rank, peer, correlation, common_days,
       symbol IN (SELECT symbol FROM active_positions) AND peer IN (SELECT symbol FROM active_positions) AS both_held
FROM ranked WHERE rank <= 5
