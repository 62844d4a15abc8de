WITH r AS (SELECT * FROM daily_returns WHERE date > DATE '2021-12-31' AND date <= DATE '2026-12-31'),
m AS (SELECT date, daily_return AS mr FROM r WHERE symbol = '^QMX'),
p AS (SELECT r.symbol, r.daily_return AS sr, m.mr FROM r JOIN m ON r.date = m.date
      WHERE r.symbol <> '^QMX')
SELECT symbol, covar_pop(sr, mr) / var_pop(mr) AS beta, count(*) AS n_days
FROM p GROUP BY symbol HAVING count(*) >= 60 AND var_pop(mr) <> 0
