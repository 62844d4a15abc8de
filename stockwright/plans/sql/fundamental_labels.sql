SELECT v.symbol, v.industry, v.sector, v.calendarYear, e.positive_eps_growth_3yrs, e.recent_eps_growth,
       k.debtToEquity, k.currentRatio, k.inventoryTurnover, k.roe, k.roic,
       CASE WHEN e.positive_eps_growth_3yrs = 1 THEN 'good' WHEN e.recent_eps_growth = 1 THEN 'fair'
            WHEN e.symbol IS NULL THEN NULL ELSE 'poor' END AS eps_growth_analysis,
       CASE WHEN k.debtToEquity IS NULL THEN NULL ELSE CASE WHEN k.debtToEquity < 0 THEN 'poor' ELSE CASE WHEN k.debtToEquity <= 0.5 THEN 'good' WHEN k.debtToEquity <= 1 THEN 'fair' ELSE 'poor' END END END AS debt_to_equity_analysis,
       CASE WHEN k.currentRatio IS NULL THEN NULL ELSE CASE WHEN k.currentRatio >= 2 THEN 'good' WHEN k.currentRatio >= 1.5 THEN 'fair' ELSE 'poor' END END AS current_ratio_analysis,
       CASE WHEN k.inventoryTurnover IS NULL THEN NULL ELSE CASE WHEN k.inventoryTurnover >= 6 THEN 'good' WHEN k.inventoryTurnover >= 3 THEN 'fair' ELSE 'poor' END END AS inventory_analysis,
       CASE WHEN k.roe IS NULL THEN NULL ELSE CASE WHEN k.roe >= 0.15 THEN 'good' WHEN k.roe >= 0.1 THEN 'fair' ELSE 'poor' END END AS roe_analysis,
       CASE WHEN k.roic IS NULL THEN NULL ELSE CASE WHEN k.roic >= 0.15 THEN 'good' WHEN k.roic >= 0.08 THEN 'fair' ELSE 'poor' END END AS roic_analysis
FROM decision_view v LEFT JOIN eps_summary e ON v.symbol = e.symbol
LEFT JOIN latest_key_metrics k ON v.symbol = k.symbol
