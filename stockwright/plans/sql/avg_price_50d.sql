SELECT symbol, exchangeShortName, latest_price_date, latest_close_price, _50day_avg_price, days_50 AS days_considered
FROM price_averages
