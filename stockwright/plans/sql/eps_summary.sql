WITH kept AS (
  SELECT i.symbol, s.exchangeShortName, i.calendarYear, i.eps
  FROM income_asof i JOIN scope s ON i.symbol = s.symbol
  WHERE i.calendarYear >= 2022),
flags AS (
  SELECT *, CASE WHEN eps > lag(eps) OVER (PARTITION BY symbol ORDER BY calendarYear) THEN 1 ELSE 0 END AS grew,
         row_number() OVER (PARTITION BY symbol ORDER BY calendarYear DESC) AS back
  FROM kept),
per_symbol AS (
  SELECT symbol, avg(eps) AS mean_eps, sum(grew) FILTER (WHERE back <= 3) AS grew3 FROM flags GROUP BY symbol)
SELECT f.symbol, f.exchangeShortName, f.calendarYear, f.eps AS ttm_eps, f.grew AS recent_eps_growth,
       CASE WHEN p.grew3 = 3 THEN 1 ELSE 0 END AS positive_eps_growth_3yrs,
       round(p.mean_eps::DECIMAL(38, 10), 2)::DOUBLE AS _5yr_avg_eps
FROM flags f JOIN per_symbol p ON f.symbol = p.symbol
WHERE f.back = 1
