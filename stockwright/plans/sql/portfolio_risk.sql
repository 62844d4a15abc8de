-- Daily risk of the active holdings per exchange against the index, over the five years up to the as-of date.
WITH pr_span AS (
  SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev
  FROM all_valid WHERE date > DATE '2021-12-31' AND date <= DATE '2026-12-31'
),
pr_returns AS (SELECT symbol, date, close / prev - 1.0 AS r FROM pr_span WHERE prev > 0),
pr_daily AS (
  SELECT p.exchange, r.date, sum(p.cost * r.r) / NULLIF(sum(p.cost), 0) AS p
  FROM active_positions p JOIN pr_returns r ON r.symbol = p.symbol
  GROUP BY p.exchange, r.date
),
pr_both AS (
  SELECT d.exchange, d.p, i.r AS i
  FROM pr_daily d JOIN pr_returns i ON i.symbol = '^QMX' AND i.date = d.date
  WHERE d.p IS NOT NULL
)
SELECT exchange, count(*) AS days, avg(p) * 252 * 100.0 AS annual_return_pct,
       stddev_samp(p) * sqrt(252) * 100.0 AS annual_volatility_pct,
       avg(i) * 252 * 100.0 AS index_annual_return_pct,
       stddev_samp(i) * sqrt(252) * 100.0 AS index_annual_volatility_pct,
       covar_samp(p, i) / NULLIF(var_samp(i), 0) AS beta, corr(p, i) AS correlation,
       stddev_samp(p - i) * sqrt(252) * 100.0 AS tracking_error_pct,
       avg(p - i) / NULLIF(stddev_samp(p - i), 0) * sqrt(252) AS information_ratio
FROM pr_both GROUP BY exchange
