WITH kept AS (SELECT symbol, calendarYear, eps FROM income_asof WHERE calendarYear >= 2022),
ends AS (
  SELECT l.symbol, CASE WHEN l.eps > 0 AND f.eps > 0 AND l.calendarYear <> f.calendarYear
                        THEN (pow(l.eps / f.eps, 1.0 / (l.calendarYear - f.calendarYear)) - 1) * 100 END AS eps_cagr
  FROM (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY calendarYear DESC) = 1) l
  JOIN (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY calendarYear) = 1) f ON l.symbol = f.symbol),
dividends AS (
  SELECT trim(symbol) AS symbol, 100 * lastAnnualDividend / NULLIF(price, 0) AS dividend_yield
  FROM stock_screener
  QUALIFY row_number() OVER (PARTITION BY trim(symbol)
          ORDER BY date_added DESC, (marketCap IS NOT NULL) DESC, marketCap DESC, companyName DESC,
                   exchangeShortName DESC, sector DESC, industry DESC, beta DESC, price DESC) = 1),
r AS (
  SELECT v.symbol, v.exchangeShortName, v.final_pe_ratio, e.eps_cagr, d.dividend_yield,
         CASE WHEN v.final_pe_ratio > 0 AND e.eps_cagr > 0 THEN v.final_pe_ratio / e.eps_cagr END AS peg,
         CASE WHEN v.final_pe_ratio > 0 THEN (e.eps_cagr + coalesce(d.dividend_yield, 0)) / v.final_pe_ratio END AS lynch_ratio
  FROM decision_view v LEFT JOIN ends e ON v.symbol = e.symbol LEFT JOIN dividends d ON v.symbol = d.symbol)
SELECT *, CASE WHEN lynch_ratio >= 2 THEN 'good' WHEN lynch_ratio >= 1 THEN 'fair' WHEN lynch_ratio IS NOT NULL THEN 'poor' END AS lynch_analysis
FROM r
