WITH p AS (
  SELECT f.*, f.wacc / 100 AS r, s.outstandingShares
  FROM fcf_projection f LEFT JOIN load_shares_float s ON f.symbol = s.symbol),
v AS (
  SELECT *, yr1_prog_fcf / pow(1 + r, 1) AS pv_fcf_yr1, yr2_prog_fcf / pow(1 + r, 2) AS pv_fcf_yr2,
         yr3_prog_fcf / pow(1 + r, 3) AS pv_fcf_yr3, yr4_prog_fcf / pow(1 + r, 4) AS pv_fcf_yr4,
         yr5_prog_fcf / pow(1 + r, 5) AS pv_fcf_yr5, terminal_value / pow(1 + r, 5) AS pv_fcf_terminal_value
  FROM p)
SELECT symbol, exchangeShortName, calendarYear, current_fcf, wacc, pv_fcf_yr1, pv_fcf_yr2, pv_fcf_yr3, pv_fcf_yr4,
       pv_fcf_yr5, pv_fcf_terminal_value,
       pv_fcf_yr1 + pv_fcf_yr2 + pv_fcf_yr3 + pv_fcf_yr4 + pv_fcf_yr5 + pv_fcf_terminal_value AS todays_value,
       outstandingShares,
       (pv_fcf_yr1 + pv_fcf_yr2 + pv_fcf_yr3 + pv_fcf_yr4 + pv_fcf_yr5 + pv_fcf_terminal_value)
         / NULLIF(outstandingShares, 0) AS dcf_fair_value
FROM v
