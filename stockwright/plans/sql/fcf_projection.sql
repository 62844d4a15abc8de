WITH j AS (
  SELECT f.symbol, f.exchangeShortName, f.calendarYear, f.recent_free_cash_flow AS current_fcf, f.fcf_cagr,
         f.fcf_cagr / 100 AS g, w.wacc, w.wacc / 100 AS r, rr.gdp / 100 AS t
  FROM fcf_growth f JOIN wacc w ON f.symbol = w.symbol
  LEFT JOIN reference_rates rr ON f.exchangeShortName = rr.exchangeShortName)
SELECT symbol, exchangeShortName, calendarYear, current_fcf, fcf_cagr,
       current_fcf * pow(1 + g, 1) AS yr1_prog_fcf, current_fcf * pow(1 + g, 2) AS yr2_prog_fcf,
       current_fcf * pow(1 + g, 3) AS yr3_prog_fcf, current_fcf * pow(1 + g, 4) AS yr4_prog_fcf,
       current_fcf * pow(1 + g, 5) AS yr5_prog_fcf, wacc,
       CASE WHEN r > t THEN current_fcf * pow(1 + g, 5) * (1 + t) / (r - t) END AS terminal_value
FROM j
