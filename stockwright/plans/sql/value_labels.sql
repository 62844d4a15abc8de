SELECT v.symbol, p.latest_price_date, v.latest_close_price, v.final_pe_ratio,
       v.latest_close_price / NULLIF(p.ttm_eps, 0) AS live_peratio, v.pbratio,
       v.latest_close_price / NULLIF(k.bookValuePerShare, 0) AS live_pbratio, v.ratio_pe_into_pb,
       pc.price_fcf_ratio, v.price_ocf_ratio, k.priceToSalesRatio,
       CASE WHEN p.ttm_eps <= 0 THEN 'poor' ELSE CASE WHEN v.final_pe_ratio IS NULL THEN NULL ELSE CASE WHEN v.final_pe_ratio < 0 THEN 'poor' ELSE CASE WHEN v.final_pe_ratio <= 15 THEN 'good' WHEN v.final_pe_ratio <= 25 THEN 'fair' ELSE 'poor' END END END END AS pe_ratio_analysis,
       CASE WHEN p.ttm_eps <= 0 THEN 'poor' ELSE CASE WHEN (v.final_pe_ratio / NULLIF(v.sector_pe_ratio, 0)) IS NULL THEN NULL ELSE CASE WHEN (v.final_pe_ratio / NULLIF(v.sector_pe_ratio, 0)) < 0 THEN 'poor' ELSE CASE WHEN (v.final_pe_ratio / NULLIF(v.sector_pe_ratio, 0)) <= 0.8 THEN 'good' WHEN (v.final_pe_ratio / NULLIF(v.sector_pe_ratio, 0)) <= 1 THEN 'fair' ELSE 'poor' END END END END AS pe_and_sector_pe_analysis,
       CASE WHEN v.pbratio IS NULL THEN NULL ELSE CASE WHEN v.pbratio < 0 THEN 'poor' ELSE CASE WHEN v.pbratio <= 1.5 THEN 'good' WHEN v.pbratio <= 3 THEN 'fair' ELSE 'poor' END END END AS pb_ratio_analysis,
       CASE WHEN p.ttm_eps <= 0 THEN 'poor' ELSE CASE WHEN v.ratio_pe_into_pb IS NULL THEN NULL ELSE CASE WHEN v.ratio_pe_into_pb < 0 THEN 'poor' ELSE CASE WHEN v.ratio_pe_into_pb <= 22.5 THEN 'good' WHEN v.ratio_pe_into_pb <= 50 THEN 'fair' ELSE 'poor' END END END END AS pepb_ratio_analysis,
       CASE WHEN k.priceToSalesRatio IS NULL THEN NULL ELSE CASE WHEN k.priceToSalesRatio < 0 THEN 'poor' ELSE CASE WHEN k.priceToSalesRatio <= 1.5 THEN 'good' WHEN k.priceToSalesRatio <= 3 THEN 'fair' ELSE 'poor' END END END AS price_to_sales_analysis,
       CASE WHEN v.price_ocf_ratio IS NULL THEN NULL ELSE CASE WHEN v.price_ocf_ratio < 0 THEN 'poor' ELSE CASE WHEN v.price_ocf_ratio <= 10 THEN 'good' WHEN v.price_ocf_ratio <= 20 THEN 'fair' ELSE 'poor' END END END AS price_ocf_analysis
FROM decision_view v LEFT JOIN pe_pb_ratios p ON v.symbol = p.symbol
LEFT JOIN price_cashflow_ratios pc ON v.symbol = pc.symbol
LEFT JOIN latest_key_metrics k ON v.symbol = k.symbol
