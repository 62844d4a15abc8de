-- Dividend record per in-scope stock: run of yearly increases, years paid and growth over up to five years.
WITH dg_rows AS (
  SELECT c.symbol, s.exchangeShortName, c.calendarYear, -c.dividendsPaid AS paid
  FROM cash_flow_asof c JOIN scope s ON s.symbol = c.symbol
  WHERE c.dividendsPaid IS NOT NULL
),
dg_marked AS (
  SELECT *, lag(calendarYear) OVER w AS prev_year, lag(paid) OVER w AS prev_paid,
         max(calendarYear) OVER (PARTITION BY symbol) AS latest_year
  FROM dg_rows WINDOW w AS (PARTITION BY symbol ORDER BY calendarYear)
),
dg_symbols AS (
  SELECT symbol, any_value(exchangeShortName) AS exchangeShortName, max(calendarYear) AS calendarYear,
         max(CASE WHEN prev_year = calendarYear - 1 AND prev_paid > 0 AND paid > prev_paid THEN NULL
                  ELSE calendarYear END) AS last_break,
         count(*) FILTER (WHERE paid > 0) AS years_paid,
         min(calendarYear) FILTER (WHERE calendarYear >= latest_year - 5 AND paid > 0) AS base_year
  FROM dg_marked GROUP BY symbol
)
SELECT d.symbol, d.exchangeShortName, d.calendarYear, l.paid AS dividends_paid, d.years_paid,
       d.calendarYear - d.last_break AS increase_streak,
       CASE WHEN l.paid > 0 AND b.paid > 0 AND d.calendarYear <> d.base_year
            THEN (pow(l.paid::DOUBLE / b.paid::DOUBLE, 1.0 / (d.calendarYear - d.base_year)) - 1) * 100 END
         AS dividend_cagr
FROM dg_symbols d
JOIN dg_rows l ON l.symbol = d.symbol AND l.calendarYear = d.calendarYear
LEFT JOIN dg_rows b ON b.symbol = d.symbol AND b.calendarYear = d.base_year
