SELECT * FROM (
  SELECT symbol, date, lag(date) OVER w AS prev_date, close,
         (close / NULLIF(lag(close) OVER w, 0) - 1) * 100 AS daily_return
  FROM all_valid WINDOW w AS (PARTITION BY symbol ORDER BY date))
WHERE prev_date IS NOT NULL
