WITH p AS (
  SELECT symbol, (CASE WHEN debt_to_equity_analysis IN ('good', 'Y') THEN 2 WHEN debt_to_equity_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN current_ratio_analysis IN ('good', 'Y') THEN 2 WHEN current_ratio_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN inventory_analysis IN ('good', 'Y') THEN 2 WHEN inventory_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN roe_analysis IN ('good', 'Y') THEN 2 WHEN roe_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN roic_analysis IN ('good', 'Y') THEN 2 WHEN roic_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN pe_ratio_analysis IN ('good', 'Y') THEN 2 WHEN pe_ratio_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN pe_and_sector_pe_analysis IN ('good', 'Y') THEN 2 WHEN pe_and_sector_pe_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN pb_ratio_analysis IN ('good', 'Y') THEN 2 WHEN pb_ratio_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN pepb_ratio_analysis IN ('good', 'Y') THEN 2 WHEN pepb_ratio_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN price_to_sales_analysis IN ('good', 'Y') THEN 2 WHEN price_to_sales_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN price_ocf_analysis IN ('good', 'Y') THEN 2 WHEN price_ocf_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN is_roic_greater_wacc IN ('good', 'Y') THEN 2 WHEN is_roic_greater_wacc = 'fair' THEN 1 ELSE 0 END) AS f_pts, (CASE WHEN eps_growth_analysis IN ('good', 'Y') THEN 2 WHEN eps_growth_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN ebitda_growth IN ('good', 'Y') THEN 2 WHEN ebitda_growth = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN netincome_growth IN ('good', 'Y') THEN 2 WHEN netincome_growth = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN sales_growth IN ('good', 'Y') THEN 2 WHEN sales_growth = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN roe_growth IN ('good', 'Y') THEN 2 WHEN roe_growth = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN shareholder_equity_growth IN ('good', 'Y') THEN 2 WHEN shareholder_equity_growth = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN operating_cash_flow_growth IN ('good', 'Y') THEN 2 WHEN operating_cash_flow_growth = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN divident_growth IN ('good', 'Y') THEN 2 WHEN divident_growth = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN rdexpense_growth IN ('good', 'Y') THEN 2 WHEN rdexpense_growth = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN capex_growth_ofc IN ('good', 'Y') THEN 2 WHEN capex_growth_ofc = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN capex_growth_revenue IN ('good', 'Y') THEN 2 WHEN capex_growth_revenue = 'fair' THEN 1 ELSE 0 END) AS g_pts,
         (CASE WHEN debt_to_equity_analysis IN ('good', 'Y') THEN 2 WHEN debt_to_equity_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN current_ratio_analysis IN ('good', 'Y') THEN 2 WHEN current_ratio_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN roe_analysis IN ('good', 'Y') THEN 2 WHEN roe_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN pe_ratio_analysis IN ('good', 'Y') THEN 2 WHEN pe_ratio_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN pb_ratio_analysis IN ('good', 'Y') THEN 2 WHEN pb_ratio_analysis = 'fair' THEN 1 ELSE 0 END) + (CASE WHEN eps_growth_analysis IN ('good', 'Y') THEN 2 WHEN eps_growth_analysis = 'fair' THEN 1 ELSE 0 END) AS main_score, (CASE WHEN inventory_analysis IN ('good', 'Y') THEN 2 WHEN inventory_analysis = 'fair' THEN 1 ELSE 0 END) AS inventory_score,
         (CASE WHEN is_roic_greater_wacc IN ('good', 'Y') THEN 2 WHEN is_roic_greater_wacc = 'fair' THEN 1 ELSE 0 END) AS roic_wacc_score
  FROM company_analysis),
s AS (
  SELECT *, (22 + (49 * f_pts + 12) // 24)::INTEGER AS fundamental_score,
         (28 + (40 * g_pts + 11) // 22)::INTEGER AS growth_score FROM p)
SELECT symbol, fundamental_score, CASE WHEN fundamental_score >= 53 THEN 'pass' ELSE 'fail' END AS fundamental_signal,
       growth_score, CASE WHEN growth_score >= 47 THEN 'pass' ELSE 'fail' END AS growth_signal,
       inventory_score::INTEGER AS inventory_score,
       CASE WHEN main_score >= 8 THEN 'pass' ELSE 'fail' END AS main_param_signal, main_score::INTEGER AS main_score,
       roic_wacc_score::INTEGER AS roic_wacc_score, (fundamental_score + growth_score)::INTEGER AS total_score
FROM s
