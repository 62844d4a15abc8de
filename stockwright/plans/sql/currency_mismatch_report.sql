WITH h AS (
  SELECT trim(symbol) AS symbol, upper(trim(exchangeShortName)) AS exchangeShortName,
         CASE upper(trim(exchangeShortName)) WHEN 'NYSE' THEN 'USD' WHEN 'NASDAQ' THEN 'USD'
              WHEN 'NSE' THEN 'INR' WHEN 'BSE' THEN 'INR' END AS home_currency
  FROM symbol_list)
SELECT i.symbol, i.calendarYear, h.exchangeShortName, h.home_currency,
       NULLIF(upper(trim(i.reportedCurrency)), '') AS reportedCurrency
FROM income_asof i JOIN h ON i.symbol = h.symbol
WHERE h.home_currency IS NOT NULL
  AND (NULLIF(upper(trim(i.reportedCurrency)), '') IS NULL
       OR NULLIF(upper(trim(i.reportedCurrency)), '') <> h.home_currency)
