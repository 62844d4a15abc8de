SELECT symbol, year(date)::INTEGER AS year, date, close,
       (close - first_value(close) OVER w) / NULLIF(first_value(close) OVER w, 0) * 100 AS ytd_return
FROM scoped_valid
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
WINDOW w AS (PARTITION BY symbol, year(date) ORDER BY date)
