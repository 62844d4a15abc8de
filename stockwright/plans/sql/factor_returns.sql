WITH k AS (
  SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS y, * EXCLUDE (symbol, calendarYear) FROM key_metrics WHERE y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, y ORDER BY date_added DESC, date DESC, bookValuePerShare DESC, priceToSalesRatio DESC,
                             debtToEquity DESC, currentRatio DESC, inventoryTurnover DESC, roe DESC, roic DESC, peRatio DESC) = 1),
g AS (
  SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS y, * EXCLUDE (symbol, calendarYear) FROM financial_growth WHERE y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, y ORDER BY date_added DESC, date DESC, fiveYShareholdersEquityGrowthPerShare DESC,
                             fiveYOperatingCFGrowthPerShare DESC, fiveYDividendperShareGrowthPerShare DESC, rdexpenseGrowth DESC) = 1),
filed AS (
  SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS y, min(fillingDate) AS filed FROM income_statement GROUP BY ALL),
known AS (
  SELECT * FROM (SELECT symbol, y, peRatio, pbRatio, priceToSalesRatio, debtToEquity, currentRatio, inventoryTurnover, roe, roic,
                        revenueGrowth, netIncomeGrowth FROM k FULL JOIN g USING (symbol, y)) JOIN filed USING (symbol, y)),
latest AS (
  SELECT r.exchangeShortName AS exchange, r.year, r.rate_of_return, k.*
  FROM annual_returns r JOIN known k ON r.symbol = k.symbol AND k.filed < make_date(r.year, 1, 1)
  WHERE r.rate_of_return IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.symbol, r.year ORDER BY k.y DESC) = 1),
v AS (
  SELECT * FROM (UNPIVOT (SELECT * FROM latest WHERE y >= year - 2)
                 ON peRatio, pbRatio, priceToSalesRatio, debtToEquity, currentRatio, inventoryTurnover, roe, roic, revenueGrowth, netIncomeGrowth
                 INTO NAME metric VALUE m)
  WHERE NOT isnan(m) AND NOT (m < 0 AND metric IN ('peRatio', 'pbRatio', 'debtToEquity'))),
f AS (
  SELECT *, (1 + (5 * (row_number() OVER (PARTITION BY exchange, year, metric ORDER BY m, symbol) - 1))
                 // count(*) OVER (PARTITION BY exchange, year, metric))::INTEGER AS fifth
  FROM v)
SELECT exchange, year, metric, fifth, count(*) AS stocks, min(m) AS lowest, max(m) AS highest,
       avg(rate_of_return) AS mean_return, median(rate_of_return) AS median_return
FROM f GROUP BY exchange, year, metric, fifth
