SELECT symbol, calendarYear, date, reportedCurrency, revenue, ebitda, depreciationAndAmortization, interestExpense, incomeBeforeTax, incomeTaxExpense, netIncome, eps, weightedAverageShsOut, date_added, restated
FROM (SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS calendarYear, date,
             CASE WHEN regexp_matches(reportedCurrency, '^\s*$') THEN NULL ELSE reportedCurrency END
               AS reportedCurrency,
             revenue, ebitda, depreciationAndAmortization, interestExpense, incomeBeforeTax, incomeTaxExpense, netIncome, eps, weightedAverageShsOut, date_added,
             count(DISTINCT date_added) OVER k > 1 AS restated,
             row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                                ORDER BY date_added DESC, acceptedDate DESC, revenue DESC, ebitda DESC, depreciationAndAmortization DESC, interestExpense DESC, incomeBeforeTax DESC, incomeTaxExpense DESC, netIncome DESC, eps DESC, weightedAverageShsOut DESC) AS rn
      FROM income_statement
      WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL
      WINDOW k AS (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)))
WHERE rn = 1
