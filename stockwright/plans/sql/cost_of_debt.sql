WITH j AS (
  SELECT i.symbol, i.calendarYear, i.date, i.ebitda - i.depreciationAndAmortization AS ebit,
         CASE WHEN i.incomeBeforeTax IS NULL OR i.incomeBeforeTax <= 0 THEN 0.0
              WHEN i.incomeTaxExpense IS NULL THEN NULL
              ELSE least(greatest(i.incomeTaxExpense::DOUBLE / i.incomeBeforeTax, 0.0), 1.0) END AS effective_tax_rate,
         i.interestExpense, b.totalDebt
  FROM income_asof i JOIN balance_asof b ON i.symbol = b.symbol AND i.calendarYear = b.calendarYear
  QUALIFY row_number() OVER (PARTITION BY i.symbol ORDER BY i.calendarYear DESC) = 1)
SELECT symbol, calendarYear, date, ebit, effective_tax_rate,
       CASE WHEN totalDebt IS NULL OR totalDebt <= 0 THEN 0.0
            ELSE 100.0 * interestExpense / totalDebt * (1 - effective_tax_rate) END AS after_tax_cost_of_debt
FROM j
