WITH r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM scoped_valid)
SELECT symbol, any_value(exchangeShortName) AS exchangeShortName, max(date) AS latest_price_date,
       arg_max(close, date) AS latest_close_price,
       CASE WHEN min(close) FILTER (WHERE rn <= 50) = max(close) FILTER (WHERE rn <= 50)
            THEN min(close) FILTER (WHERE rn <= 50) ELSE avg(close) FILTER (WHERE rn <= 50) END AS _50day_avg_price, count(*) FILTER (WHERE rn <= 50) AS days_50,
       CASE WHEN min(close) FILTER (WHERE rn <= 200) = max(close) FILTER (WHERE rn <= 200)
            THEN min(close) FILTER (WHERE rn <= 200) ELSE avg(close) FILTER (WHERE rn <= 200) END AS _200day_avg_price, count(*) FILTER (WHERE rn <= 200) AS days_200,
       CASE WHEN min(close) FILTER (WHERE date > DATE '2021-12-31') = max(close) FILTER (WHERE date > DATE '2021-12-31')
            THEN min(close) FILTER (WHERE date > DATE '2021-12-31') ELSE avg(close) FILTER (WHERE date > DATE '2021-12-31') END AS _5yr_avg_price,
       count(*) FILTER (WHERE date > DATE '2021-12-31') AS days_5y
FROM r GROUP BY symbol
