SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS calendarYear, date, bookValuePerShare, priceToSalesRatio, debtToEquity, currentRatio, inventoryTurnover, roe, roic, capexToOperatingCashFlow, capexToRevenue, grahamNumber, grahamNetNet, date_added
FROM key_metrics
WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                           ORDER BY date_added DESC, date DESC, bookValuePerShare DESC, priceToSalesRatio DESC, debtToEquity DESC, currentRatio DESC, inventoryTurnover DESC, roe DESC, roic DESC, capexToOperatingCashFlow DESC, capexToRevenue DESC, grahamNumber DESC, grahamNetNet DESC) = 1
