SELECT v.symbol, e.ebitda_cagr, n.netincome_cagr, r.revenue_cagr, k.roe, k.roic, w.wacc,
       CASE WHEN e.ebitda_cagr IS NULL THEN NULL ELSE CASE WHEN e.ebitda_cagr >= 15 THEN 'good' WHEN e.ebitda_cagr >= 5 THEN 'fair' ELSE 'poor' END END AS ebitda_growth,
       CASE WHEN n.netincome_cagr IS NULL THEN NULL ELSE CASE WHEN n.netincome_cagr >= 15 THEN 'good' WHEN n.netincome_cagr >= 5 THEN 'fair' ELSE 'poor' END END AS netincome_growth,
       CASE WHEN r.revenue_cagr IS NULL THEN NULL ELSE CASE WHEN r.revenue_cagr >= 15 THEN 'good' WHEN r.revenue_cagr >= 5 THEN 'fair' ELSE 'poor' END END AS sales_growth,
       CASE WHEN k.roe IS NULL THEN NULL ELSE CASE WHEN k.roe >= 0.2 THEN 'good' WHEN k.roe >= 0.12 THEN 'fair' ELSE 'poor' END END AS roe_growth,
       CASE WHEN g.fiveYShareholdersEquityGrowthPerShare IS NULL THEN NULL ELSE CASE WHEN g.fiveYShareholdersEquityGrowthPerShare >= 0.5 THEN 'good' WHEN g.fiveYShareholdersEquityGrowthPerShare >= 0 THEN 'fair' ELSE 'poor' END END AS shareholder_equity_growth,
       CASE WHEN g.fiveYOperatingCFGrowthPerShare IS NULL THEN NULL ELSE CASE WHEN g.fiveYOperatingCFGrowthPerShare >= 0.5 THEN 'good' WHEN g.fiveYOperatingCFGrowthPerShare >= 0 THEN 'fair' ELSE 'poor' END END AS operating_cash_flow_growth,
       CASE WHEN g.fiveYDividendperShareGrowthPerShare IS NULL THEN NULL ELSE CASE WHEN g.fiveYDividendperShareGrowthPerShare >= 0.5 THEN 'good' WHEN g.fiveYDividendperShareGrowthPerShare >= 0 THEN 'fair' ELSE 'poor' END END AS divident_growth,
       CASE WHEN g.rdexpenseGrowth IS NULL THEN NULL ELSE CASE WHEN g.rdexpenseGrowth >= 0.1 THEN 'good' WHEN g.rdexpenseGrowth >= 0 THEN 'fair' ELSE 'poor' END END AS rdexpense_growth,
       CASE WHEN k.capexToOperatingCashFlow IS NULL THEN NULL ELSE CASE WHEN k.capexToOperatingCashFlow < 0 THEN 'poor' ELSE CASE WHEN k.capexToOperatingCashFlow <= 0.3 THEN 'good' WHEN k.capexToOperatingCashFlow <= 0.6 THEN 'fair' ELSE 'poor' END END END AS capex_growth_ofc,
       CASE WHEN k.capexToRevenue IS NULL THEN NULL ELSE CASE WHEN k.capexToRevenue < 0 THEN 'poor' ELSE CASE WHEN k.capexToRevenue <= 0.05 THEN 'good' WHEN k.capexToRevenue <= 0.1 THEN 'fair' ELSE 'poor' END END END AS capex_growth_revenue,
       CASE WHEN k.roic IS NULL OR w.wacc IS NULL THEN NULL WHEN 100 * k.roic > w.wacc THEN 'Y' ELSE 'N' END
         AS is_roic_greater_wacc
FROM decision_view v LEFT JOIN ebitda_growth e ON v.symbol = e.symbol
LEFT JOIN netincome_growth n ON v.symbol = n.symbol
LEFT JOIN revenue_growth r ON v.symbol = r.symbol
LEFT JOIN latest_key_metrics k ON v.symbol = k.symbol
LEFT JOIN latest_growth_metrics g ON v.symbol = g.symbol
LEFT JOIN wacc w ON v.symbol = w.symbol
