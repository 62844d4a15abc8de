WITH i AS (
  SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS y FROM income_statement WHERE y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, y ORDER BY date_added DESC, acceptedDate DESC, revenue DESC, ebitda DESC) = 1),
b AS (
  SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS y FROM balance_sheet WHERE y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, y ORDER BY date_added DESC, acceptedDate DESC, cashAndCashEquivalents DESC) = 1),
c AS (
  SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS y FROM cash_flow_statement WHERE y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, y ORDER BY date_added DESC, acceptedDate DESC, operatingCashFlow DESC) = 1),
found AS (SELECT symbol, y FROM i UNION SELECT symbol, y FROM b UNION SELECT symbol, y FROM c),
checks AS (
  SELECT symbol, y, 'gross_profit' AS check_name, revenue - costOfRevenue AS expected, grossProfit AS actual FROM i
  UNION ALL SELECT symbol, y, 'total_assets', totalLiabilities + totalStockholdersEquity, totalAssets FROM b
  UNION ALL SELECT symbol, y, 'net_debt', totalDebt - cashAndCashEquivalents, netDebt FROM b
  UNION ALL SELECT symbol, y, 'free_cash_flow', operatingCashFlow + capitalExpenditure, freeCashFlow FROM c
  UNION ALL SELECT symbol, y, 'net_income', i.netIncome, c.netIncome FROM c JOIN i USING (symbol, y)
  UNION ALL SELECT symbol, y, 'depreciation', i.depreciationAndAmortization, c.depreciationAndAmortization
            FROM c JOIN i USING (symbol, y))
SELECT symbol, y AS calendarYear, check_name, expected, actual, actual - expected AS difference FROM checks WHERE actual <> expected
UNION ALL SELECT symbol, y, 'missing_income_statement', NULL, NULL, NULL FROM found ANTI JOIN i USING (symbol, y)
UNION ALL SELECT symbol, y, 'missing_balance_sheet', NULL, NULL, NULL FROM found ANTI JOIN b USING (symbol, y)
UNION ALL SELECT symbol, y, 'missing_cash_flow_statement', NULL, NULL, NULL FROM found ANTI JOIN c USING (symbol, y)
