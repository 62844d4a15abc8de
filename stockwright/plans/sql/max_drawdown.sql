WITH w AS (
  SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM all_valid WHERE close > 0 AND date > DATE '2021-12-31' AND date <= DATE '2026-12-31'),
d AS (SELECT *, (1 - close / peak) * 100 AS dd FROM w),
worst AS (SELECT symbol, max(dd) AS max_drawdown_pct FROM d GROUP BY symbol),
trough AS (SELECT d.symbol, min(d.date) AS trough_date, any_value(w.max_drawdown_pct) AS max_drawdown_pct
           FROM d JOIN worst w ON d.symbol = w.symbol AND d.dd = w.max_drawdown_pct GROUP BY d.symbol)
SELECT t.symbol, t.max_drawdown_pct,
       (SELECT min(x.date) FROM d x WHERE x.symbol = t.symbol AND x.date <= t.trough_date
          AND x.close = (SELECT y.peak FROM d y WHERE y.symbol = t.symbol AND y.date = t.trough_date)) AS peak_date,
       t.trough_date
FROM trough t
