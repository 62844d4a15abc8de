SELECT * FROM (VALUES ('NYSE', 5.3, 1.5), ('NASDAQ', 5.3, 1.5), ('NSE', 7.4, 5.5), ('BSE', 7.4, 5.5))
  AS t(exchangeShortName, risk_free_rate, gdp)
