SELECT symbol, calendarYear, date, reportedCurrency, operatingCashFlow, capitalExpenditure, freeCashFlow, dividendsPaid, date_added, restated
FROM (SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS calendarYear, date,
             CASE WHEN regexp_matches(reportedCurrency, '^\s*$') THEN NULL ELSE reportedCurrency END
               AS reportedCurrency,
             operatingCashFlow, capitalExpenditure, freeCashFlow, dividendsPaid, date_added,
             count(DISTINCT date_added) OVER k > 1 AS restated,
             row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                                ORDER BY date_added DESC, acceptedDate DESC, operatingCashFlow DESC, capitalExpenditure DESC, freeCashFlow DESC, dividendsPaid DESC) AS rn
      FROM cash_flow_statement
      WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL
      WINDOW k AS (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)))
WHERE rn = 1
