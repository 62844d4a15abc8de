WITH px AS (SELECT symbol, min(date) AS first_price_date, max(date) AS last_price_date, count(*) AS price_days
            FROM all_valid GROUP BY symbol),
yr AS (SELECT symbol, count(DISTINCT y) AS statement_years, min(y) AS first_year, max(y) AS last_year
       FROM (SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS y FROM income_statement) WHERE y IS NOT NULL
       GROUP BY symbol)
SELECT coalesce(px.symbol, yr.symbol) AS symbol, first_price_date, last_price_date,
       coalesce(price_days, 0) AS price_days, coalesce(statement_years, 0) AS statement_years, first_year, last_year
FROM px FULL JOIN yr ON px.symbol = yr.symbol
