-- Annualised daily-return statistics per symbol over the five years up to the as-of date,
-- with Sharpe and Sortino ratios against the exchange's risk-free rate (252 periods a year).
WITH ra_span AS (
  SELECT symbol, exchangeShortName, date, close,
         lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev
  FROM scoped_valid WHERE date > DATE '2021-12-31' AND date <= DATE '2026-12-31'
),
ra_returns AS (
  SELECT s.symbol, s.exchangeShortName, s.close / s.prev - 1.0 AS r,
         r.risk_free_rate::DOUBLE AS risk_free_rate, r.risk_free_rate::DOUBLE / 100.0 / 252 AS daily_rf
  FROM ra_span s LEFT JOIN reference_rates r ON r.exchangeShortName = s.exchangeShortName
  WHERE s.prev > 0
),
ra_stats AS (
  SELECT symbol, any_value(exchangeShortName) AS exchangeShortName, any_value(risk_free_rate) AS risk_free_rate,
         any_value(daily_rf) AS daily_rf, count(*) AS returns, avg(r) AS mean_r, stddev_samp(r) AS sd,
         sqrt(avg(least(r - daily_rf, 0.0) * least(r - daily_rf, 0.0))) AS down
  FROM ra_returns GROUP BY symbol
)
SELECT symbol, exchangeShortName, returns, mean_r * 252 * 100.0 AS annual_return_pct,
       sd * sqrt(252) * 100.0 AS annual_volatility_pct, risk_free_rate,
       (mean_r - daily_rf) / NULLIF(sd, 0) * sqrt(252) AS sharpe_ratio,
       (mean_r - daily_rf) / NULLIF(down, 0) * sqrt(252) AS sortino_ratio
FROM ra_stats
