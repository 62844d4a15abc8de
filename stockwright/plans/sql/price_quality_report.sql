WITH base AS (
  SELECT symbol, count(*) AS raw_rows, count(DISTINCT date) AS distinct_days,
         count(*) FILTER (WHERE close IS NULL) AS null_close, count(*) FILTER (WHERE close = 0) AS zero_close,
         count(*) FILTER (WHERE close < 0) AS negative_close, count(DISTINCT date_added) AS loads
  FROM historical_prices GROUP BY symbol),
whole AS (SELECT symbol, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM historical_prices) GROUP BY symbol),
rev AS (SELECT symbol, count(*) AS revised_days FROM (
          SELECT symbol, date FROM historical_prices GROUP BY symbol, date HAVING count(DISTINCT adjClose) > 1)
        GROUP BY symbol),
firsts AS (SELECT symbol, date, min(date_added) AS first_load FROM historical_prices GROUP BY symbol, date),
late AS (SELECT f.symbol, count(*) AS late_days FROM firsts f
         WHERE EXISTS (SELECT 1 FROM historical_prices h
                       WHERE h.symbol = f.symbol AND h.date_added < f.first_load AND h.date > f.date)
         GROUP BY f.symbol)
SELECT b.symbol, b.raw_rows, b.distinct_days, b.raw_rows - w.distinct_rows AS exact_repeats, b.null_close,
       b.zero_close, b.negative_close, coalesce(rev.revised_days, 0) AS revised_days,
       coalesce(late.late_days, 0) AS late_days, b.loads
FROM base b JOIN whole w ON b.symbol = w.symbol
LEFT JOIN rev ON b.symbol = rev.symbol LEFT JOIN late ON b.symbol = late.symbol
