SELECT coalesce(k.symbol, g.symbol) AS symbol, coalesce(k.calendarYear, g.calendarYear) AS calendarYear,
       k.bookValuePerShare, k.priceToSalesRatio, k.debtToEquity, k.currentRatio, k.inventoryTurnover, k.roe, k.roic, k.capexToOperatingCashFlow, k.capexToRevenue, k.grahamNumber, k.grahamNetNet, g.fiveYShareholdersEquityGrowthPerShare, g.fiveYOperatingCFGrowthPerShare, g.fiveYDividendperShareGrowthPerShare, g.rdexpenseGrowth
FROM metric_years k FULL JOIN growth_years g ON k.symbol = g.symbol AND k.calendarYear = g.calendarYear
