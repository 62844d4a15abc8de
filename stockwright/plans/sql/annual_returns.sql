SELECT symbol, any_value(exchangeShortName) AS exchangeShortName, year(date)::INTEGER AS year,
       max(date) AS latest_date,
       (arg_max(close, date) - arg_min(close, date)) / NULLIF(arg_min(close, date), 0) * 100 AS rate_of_return
FROM scoped_valid
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
GROUP BY symbol, year(date)
