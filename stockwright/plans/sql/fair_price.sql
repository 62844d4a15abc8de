SELECT v.symbol, d.dcf_fair_value AS fair_value, v.grahamNumber,
       CASE WHEN d.dcf_fair_value IS NOT NULL AND v.grahamNumber IS NOT NULL THEN (d.dcf_fair_value + v.grahamNumber) / 2
            ELSE coalesce(d.dcf_fair_value, v.grahamNumber) END AS avg_fair_price,
       v.latest_close_price AS live_price,
       CASE WHEN d.dcf_fair_value IS NOT NULL AND v.grahamNumber IS NOT NULL THEN (d.dcf_fair_value + v.grahamNumber) / 2
            ELSE coalesce(d.dcf_fair_value, v.grahamNumber) END / NULLIF(v.latest_close_price, 0) AS fair_price_over_live_price
FROM decision_view v LEFT JOIN dcf_valuation d ON v.symbol = d.symbol
