WITH batch AS (SELECT max(date_added) AS d FROM historical_prices),
firsts AS (
  SELECT symbol, date, min(date_added) AS first_added, bool_or(date_added = (SELECT d FROM batch)) AS in_batch
  FROM historical_prices GROUP BY symbol, date)
SELECT p.symbol, p.date, p.close, p.adjClose, p.date_added, p.valid,
       CASE WHEN NOT f.in_batch THEN 'kept' WHEN f.first_added >= (SELECT d FROM batch) THEN 'new'
            ELSE 'updated' END AS action
FROM load_price_history p JOIN firsts f ON p.symbol = f.symbol AND p.date = f.date
