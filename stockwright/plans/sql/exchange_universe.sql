SELECT symbol, upper(trim(exchangeShortName)) AS exchangeShortName, name
FROM symbol_list
WHERE upper(trim(exchangeShortName)) IN ('NYSE', 'NASDAQ', 'NSE', 'BSE') AND lower(trim(type)) = 'stock'
