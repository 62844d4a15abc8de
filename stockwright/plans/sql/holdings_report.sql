SELECT h.stock, h.symbol, h.exchange, h.latest_price, h.quantity, h.investment_price, v.company_cap, v.industry,
       v.sector, v.beta, v._5yr_avg_eps, fp.fair_value, fp.grahamNumber, fp.avg_fair_price,
       fp.fair_price_over_live_price, v._50day_avg_price, v._200day_avg_price, a.calendarYear,
       a.eps_growth_analysis, a.debt_to_equity_analysis, a.current_ratio_analysis, a.inventory_analysis, a.roe_analysis, a.roic_analysis, a.pe_ratio_analysis, a.pe_and_sector_pe_analysis, a.pb_ratio_analysis, a.pepb_ratio_analysis, a.price_to_sales_analysis, a.price_ocf_analysis, a.ebitda_growth, a.netincome_growth, a.sales_growth, a.roe_growth, a.shareholder_equity_growth, a.operating_cash_flow_growth, a.divident_growth, a.rdexpense_growth, a.capex_growth_ofc, a.capex_growth_revenue, a.is_roic_greater_wacc, s.fundamental_score, s.fundamental_signal, s.growth_score, s.growth_signal, s.inventory_score, s.main_param_signal, s.main_score, s.roic_wacc_score, s.total_score,
       r.rating, r.ratingScore, r.ratingRecommendation, DATE '2026-12-31' AS snapshot_dt
FROM portfolio_stocks h
LEFT JOIN company_analysis a ON trim(h.symbol) = a.symbol
LEFT JOIN company_score s ON trim(h.symbol) = s.symbol
LEFT JOIN load_ratings r ON trim(h.symbol) = r.symbol
LEFT JOIN decision_view v ON trim(h.symbol) = v.symbol
LEFT JOIN fair_price fp ON trim(h.symbol) = fp.symbol
WHERE h.latest_price IS NOT NULL AND h.latest_price <> 0
ORDER BY s.fundamental_score DESC NULLS LAST, h.symbol
