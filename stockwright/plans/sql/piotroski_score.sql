-- Piotroski F-score per in-scope stock and fiscal year, against the fiscal year before it.
WITH fs_income AS (
  SELECT symbol, cy AS calendarYear, revenue, grossProfit, netIncome, weightedAverageShsOut
  FROM (SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS cy,
               row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                                  ORDER BY date_added DESC NULLS LAST, acceptedDate DESC NULLS LAST, date DESC NULLS LAST,
                                           revenue DESC NULLS LAST, grossProfit DESC NULLS LAST, netIncome DESC NULLS LAST,
                                           weightedAverageShsOut DESC NULLS LAST) AS rn
        FROM income_statement WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL)
  WHERE rn = 1 AND (date IS NULL OR date <= DATE '2026-12-31')
),
fs_balance AS (
  SELECT symbol, cy AS calendarYear, totalAssets, totalCurrentAssets, totalCurrentLiabilities, totalDebt
  FROM (SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS cy,
               row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                                  ORDER BY date_added DESC NULLS LAST, acceptedDate DESC NULLS LAST, date DESC NULLS LAST,
                                           totalAssets DESC NULLS LAST, totalCurrentAssets DESC NULLS LAST,
                                           totalCurrentLiabilities DESC NULLS LAST, totalDebt DESC NULLS LAST) AS rn
        FROM balance_sheet WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL)
  WHERE rn = 1 AND (date IS NULL OR date <= DATE '2026-12-31')
),
fs_cash_flow AS (
  SELECT symbol, cy AS calendarYear, operatingCashFlow
  FROM (SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS cy,
               row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                                  ORDER BY date_added DESC NULLS LAST, acceptedDate DESC NULLS LAST, date DESC NULLS LAST,
                                           operatingCashFlow DESC NULLS LAST) AS rn
        FROM cash_flow_statement WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL)
  WHERE rn = 1 AND (date IS NULL OR date <= DATE '2026-12-31')
),
fs_facts AS (
  SELECT i.symbol, s.exchangeShortName, i.calendarYear, i.netIncome, c.operatingCashFlow,
         i.netIncome::DOUBLE / NULLIF(b.totalAssets, 0) AS roa,
         b.totalDebt::DOUBLE / NULLIF(b.totalAssets, 0) AS leverage,
         b.totalCurrentAssets::DOUBLE / NULLIF(b.totalCurrentLiabilities, 0) AS current_ratio,
         i.grossProfit::DOUBLE / NULLIF(i.revenue, 0) AS gross_margin,
         i.revenue::DOUBLE / NULLIF(b.totalAssets, 0) AS asset_turnover,
         CASE WHEN i.weightedAverageShsOut > 0 THEN i.weightedAverageShsOut END AS shares
  FROM fs_income i
  JOIN fs_balance b ON b.symbol = i.symbol AND b.calendarYear = i.calendarYear
  JOIN fs_cash_flow c ON c.symbol = i.symbol AND c.calendarYear = i.calendarYear
  JOIN scope s ON s.symbol = i.symbol
),
fs_tests AS (
  SELECT f.symbol, f.exchangeShortName, f.calendarYear,
         f.roa > 0 AS positive_roa,
         f.operatingCashFlow > 0 AS positive_cfo,
         f.roa > p.roa AS roa_up,
         f.operatingCashFlow > f.netIncome AS cfo_above_income,
         f.leverage < p.leverage AS leverage_down,
         f.current_ratio > p.current_ratio AS current_ratio_up,
         f.shares <= p.shares AS no_new_shares,
         f.gross_margin > p.gross_margin AS gross_margin_up,
         f.asset_turnover > p.asset_turnover AS asset_turnover_up
  FROM fs_facts f JOIN fs_facts p ON p.symbol = f.symbol AND p.calendarYear = f.calendarYear - 1
)
SELECT symbol, exchangeShortName, calendarYear, positive_roa, positive_cfo, roa_up, cfo_above_income, leverage_down,
       current_ratio_up, no_new_shares, gross_margin_up, asset_turnover_up,
       (positive_roa IS NOT NULL)::INT + (positive_cfo IS NOT NULL)::INT + (roa_up IS NOT NULL)::INT
         + (cfo_above_income IS NOT NULL)::INT + (leverage_down IS NOT NULL)::INT + (current_ratio_up IS NOT NULL)::INT
         + (no_new_shares IS NOT NULL)::INT + (gross_margin_up IS NOT NULL)::INT + (asset_turnover_up IS NOT NULL)::INT
         AS signals_known,
       coalesce(positive_roa, false)::INT + coalesce(positive_cfo, false)::INT + coalesce(roa_up, false)::INT
         + coalesce(cfo_above_income, false)::INT + coalesce(leverage_down, false)::INT
         + coalesce(current_ratio_up, false)::INT + coalesce(no_new_shares, false)::INT
         + coalesce(gross_margin_up, false)::INT + coalesce(asset_turnover_up, false)::INT AS f_score
FROM fs_tests
