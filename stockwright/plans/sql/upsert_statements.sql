SELECT l.symbol, l.calendarYear, l.revenue, l.ebitda, l.netIncome, l.eps, l.date_added, v.versions
FROM load_income_statement l
JOIN (SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS calendarYear, count(DISTINCT date_added) AS versions
      FROM income_statement WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL
      GROUP BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)) v
  ON l.symbol = v.symbol AND l.calendarYear = v.calendarYear
