SELECT symbol, exchangeShortName, latest_price_date, latest_close_price, _5yr_avg_price, days_5y AS days_considered
FROM price_averages
