SELECT symbol, max(latest_date) AS latest_price_date, avg(rate_of_return) AS avg_return,
       stddev_pop(rate_of_return) AS volatility, count(rate_of_return) AS count_of_years_considered
FROM annual_returns GROUP BY symbol
