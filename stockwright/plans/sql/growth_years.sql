SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS calendarYear, date, fiveYShareholdersEquityGrowthPerShare, fiveYOperatingCFGrowthPerShare, fiveYDividendperShareGrowthPerShare, rdexpenseGrowth, date_added
FROM financial_growth
WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                           ORDER BY date_added DESC, date DESC, fiveYShareholdersEquityGrowthPerShare DESC, fiveYOperatingCFGrowthPerShare DESC, fiveYDividendperShareGrowthPerShare DESC, rdexpenseGrowth DESC) = 1
