SELECT symbol, calendarYear, date, reportedCurrency, cashAndCashEquivalents, totalCurrentAssets, totalLiabilities, totalDebt, totalStockholdersEquity, date_added, restated
FROM (SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS calendarYear, date,
             CASE WHEN regexp_matches(reportedCurrency, '^\s*$') THEN NULL ELSE reportedCurrency END
               AS reportedCurrency,
             cashAndCashEquivalents, totalCurrentAssets, totalLiabilities, totalDebt, totalStockholdersEquity, date_added,
             count(DISTINCT date_added) OVER k > 1 AS restated,
             row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                                ORDER BY date_added DESC, acceptedDate DESC, cashAndCashEquivalents DESC, totalCurrentAssets DESC, totalLiabilities DESC, totalDebt DESC, totalStockholdersEquity DESC) AS rn
      FROM balance_sheet
      WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL
      WINDOW k AS (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)))
WHERE rn = 1
