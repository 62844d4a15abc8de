SELECT a.symbol, ss.price, v.company_cap, v.industry, v.sector, v.beta, v._5yr_avg_eps, fp.fair_value,
       fp.avg_fair_price, v._50day_avg_price, v._200day_avg_price, a.calendarYear,
       a.ebitda_growth, a.netincome_growth, a.sales_growth, a.roe_growth, a.shareholder_equity_growth, a.operating_cash_flow_growth, a.divident_growth, a.rdexpense_growth, a.capex_growth_ofc, a.capex_growth_revenue, a.eps_growth_analysis, r.rating, r.ratingScore,
       r.ratingRecommendation
FROM company_analysis a JOIN company_score s ON a.symbol = s.symbol
LEFT JOIN load_ratings r ON a.symbol = r.symbol
LEFT JOIN decision_view v ON a.symbol = v.symbol
LEFT JOIN fair_price fp ON a.symbol = fp.symbol
LEFT JOIN load_exchange_snapshots ss ON a.symbol = ss.symbol
WHERE s.growth_score >= 47
  AND a.symbol NOT IN (SELECT trim(symbol) FROM portfolio_stocks WHERE latest_price IS NOT NULL AND latest_price <> 0)
ORDER BY s.growth_score DESC, a.symbol
