SELECT symbol, exchangeShortName, latest_price_date, latest_close_price, _200day_avg_price, days_200 AS days_considered
FROM price_averages
