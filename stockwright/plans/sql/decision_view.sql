SELECT s.symbol, s.companyName, sc.exchangeShortName, s.industry, s.sector, sp.pe AS sector_pe_ratio, s.marketCap,
       mc.company_cap, s.beta, p.calendarYear, p._5yr_avg_eps, p._50day_avg_price, p._200day_avg_price,
       p.latest_close_price, p.final_pe_ratio, p.pbratio, p.ratio_pe_into_pb, pc.price_ocf_ratio,
       e.ebitda_cagr, n.netincome_cagr, r.revenue_cagr, g.grahamNetNet, g.grahamNumber
FROM load_exchange_snapshots s
JOIN scope sc ON s.symbol = sc.symbol
JOIN pe_pb_ratios p ON s.symbol = p.symbol
LEFT JOIN ebitda_growth e ON s.symbol = e.symbol
LEFT JOIN netincome_growth n ON s.symbol = n.symbol
LEFT JOIN revenue_growth r ON s.symbol = r.symbol
LEFT JOIN price_cashflow_ratios pc ON s.symbol = pc.symbol
LEFT JOIN graham_values g ON s.symbol = g.symbol
LEFT JOIN market_cap_band mc ON s.symbol = mc.symbol
LEFT JOIN load_sector_pe sp ON lower(trim(s.sector)) = sp.sector_key AND sc.exchangeShortName = sp.exchange
WHERE s.isEtf = false
