SELECT symbol, year(date)::INTEGER AS year,
       (arg_max(close, date) - arg_min(close, date)) / NULLIF(arg_min(close, date), 0) * 100 AS rate_of_return
FROM all_valid
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
GROUP BY symbol, year(date)
