SELECT f.symbol, f.calendarYear, f.eps_growth_analysis, f.debt_to_equity_analysis, f.current_ratio_analysis, f.inventory_analysis, f.roe_analysis, f.roic_analysis, v.pe_ratio_analysis, v.pe_and_sector_pe_analysis, v.pb_ratio_analysis, v.pepb_ratio_analysis, v.price_to_sales_analysis, v.price_ocf_analysis,
       g.ebitda_growth, g.netincome_growth, g.sales_growth, g.roe_growth, g.shareholder_equity_growth, g.operating_cash_flow_growth, g.divident_growth, g.rdexpense_growth, g.capex_growth_ofc, g.capex_growth_revenue, g.is_roic_greater_wacc
FROM fundamental_labels f LEFT JOIN value_labels v ON f.symbol = v.symbol LEFT JOIN growth_labels g ON f.symbol = g.symbol
