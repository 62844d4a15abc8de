WITH k AS (
  SELECT symbol, TRY_CAST(trim(calendarYear) AS INTEGER) AS calendarYear, date_added, acceptedDate, revenue, netIncome
  FROM income_statement WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL),
per_load AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY symbol, calendarYear, date_added
                                             ORDER BY acceptedDate DESC, revenue DESC, netIncome DESC) = 1),
agg AS (
  SELECT symbol, calendarYear, min(date_added) AS first_load, max(date_added) AS last_load, count(*) AS loads
  FROM per_load GROUP BY symbol, calendarYear HAVING count(*) >= 2)
SELECT a.symbol, a.calendarYear, a.first_load, a.last_load, f.revenue AS revenue_first, l.revenue AS revenue_last,
       f.netIncome AS net_income_first, l.netIncome AS net_income_last,
       (l.revenue - f.revenue)::DOUBLE / NULLIF(f.revenue, 0) * 100 AS revenue_change_pct, a.loads
FROM agg a
JOIN per_load f ON a.symbol = f.symbol AND a.calendarYear = f.calendarYear AND f.date_added = a.first_load
JOIN per_load l ON a.symbol = l.symbol AND a.calendarYear = l.calendarYear AND l.date_added = a.last_load
