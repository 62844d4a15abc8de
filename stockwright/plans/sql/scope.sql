-- Symbols of the four refreshed exchanges, exchange code normalised.
SELECT symbol, min(exchangeShortName) AS exchangeShortName
FROM (SELECT trim(symbol) AS symbol, upper(trim(exchangeShortName)) AS exchangeShortName FROM symbol_list)
WHERE exchangeShortName IN ('NYSE', 'NASDAQ', 'NSE', 'BSE') AND symbol IS NOT NULL
GROUP BY symbol
