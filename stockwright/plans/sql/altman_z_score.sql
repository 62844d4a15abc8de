WITH b AS (
  SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS y FROM balance_sheet WHERE y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, y ORDER BY date_added DESC, acceptedDate DESC, cashAndCashEquivalents DESC) = 1),
d AS (
  SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS y FROM balance_sheet_detail WHERE y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, y ORDER BY date_added DESC, retainedEarnings DESC NULLS LAST) = 1),
parts AS (
  SELECT b.symbol, b.y AS calendarYear, NULLIF(b.totalAssets, 0) AS a, b.totalCurrentAssets - b.totalCurrentLiabilities AS capital,
         d.retainedEarnings, i.ebitda - i.depreciationAndAmortization AS ebit, i.revenue, b.totalLiabilities,
         CASE WHEN m.symbol IS NULL THEN NULLIF(i.weightedAverageShsOut, 0) * v.close END AS market_value
  FROM b JOIN d USING (symbol, y) JOIN load_income_statement i ON i.symbol = b.symbol AND i.calendarYear = b.y
  LEFT JOIN currency_mismatch_report m ON m.symbol = b.symbol AND m.calendarYear = b.y
  ASOF LEFT JOIN all_valid v ON v.symbol = b.symbol AND v.date <= b.date),
ratios AS (
  SELECT symbol, calendarYear, capital / a AS x1, retainedEarnings / a AS x2, ebit / a AS x3,
         market_value / NULLIF(totalLiabilities, 0) AS x4, revenue / a AS x5 FROM parts)
SELECT *, 1.2 * x1 + 1.4 * x2 + 3.3 * x3 + 0.6 * x4 + x5 AS z_score,
       CASE WHEN z_score > 2.99 THEN 'safe' WHEN z_score < 1.81 THEN 'distress' WHEN z_score IS NOT NULL THEN 'grey' END AS zone
FROM ratios
