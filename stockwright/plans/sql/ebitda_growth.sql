WITH kept AS (
  SELECT i.symbol, s.exchangeShortName, i.calendarYear, i.ebitda AS v
  FROM income_asof i JOIN scope s ON i.symbol = s.symbol
  WHERE i.calendarYear >= 2022),
flags AS (
  SELECT *, v > lag(v) OVER (PARTITION BY symbol ORDER BY calendarYear) AS grew,
         row_number() OVER (PARTITION BY symbol ORDER BY calendarYear DESC) AS back,
         row_number() OVER (PARTITION BY symbol ORDER BY calendarYear) AS fwd
  FROM kept),
per_symbol AS (
  SELECT symbol, avg(v) AS mean_v, count(*) AS n FROM kept GROUP BY symbol)
SELECT l.symbol, l.exchangeShortName, l.calendarYear, l.v AS recent_ebitda,
       CASE WHEN l.grew THEN 'Y' ELSE 'N' END AS recent_ebitda_growth,
       round(p.mean_v::DECIMAL(38, 10), 2)::DOUBLE AS avg_ebitda,
       p.n AS number_of_yrs,
       CASE WHEN l.v > 0 AND f.v > 0 AND l.calendarYear <> f.calendarYear
            THEN (pow(l.v::DOUBLE / f.v::DOUBLE, 1.0 / (l.calendarYear - f.calendarYear)) - 1) * 100 END AS ebitda_cagr
FROM flags l JOIN flags f ON l.symbol = f.symbol AND f.fwd = 1
JOIN per_symbol p ON l.symbol = p.symbol
WHERE l.back = 1
