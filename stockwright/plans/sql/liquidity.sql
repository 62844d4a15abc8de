-- Per in-scope symbol over the year up to the as-of date: traded value, zero-volume days and Amihud illiquidity.
WITH lq_span AS (
  SELECT p.symbol, s.exchangeShortName, p.date, p.close, p.volume,
         lag(p.close) OVER (PARTITION BY p.symbol ORDER BY p.date) AS prev
  FROM load_price_history p JOIN scope s ON s.symbol = p.symbol
  WHERE p.valid AND p.date > DATE '2025-12-31' AND p.date <= DATE '2026-12-31'
)
SELECT symbol, any_value(exchangeShortName) AS exchangeShortName, count(*) AS trading_days,
       count(volume) AS volume_days, count(*) FILTER (WHERE volume = 0) AS zero_volume_days,
       avg(close * volume) AS avg_traded_value,
       avg(CASE WHEN close * volume > 0 AND prev > 0 THEN abs(close / prev - 1.0) / (close * volume) * 1e6 END)
         AS amihud_illiquidity
FROM lq_span GROUP BY symbol
