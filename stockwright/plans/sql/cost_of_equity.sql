SELECT e.symbol, e.expected_rate_of_return, r.risk_free_rate,
       e.expected_rate_of_return - r.risk_free_rate AS equity_risk_premium, b.beta,
       r.risk_free_rate + b.beta * (e.expected_rate_of_return - r.risk_free_rate) AS cost_of_equity
FROM expected_return e JOIN scope s ON e.symbol = s.symbol
JOIN reference_rates r ON s.exchangeShortName = r.exchangeShortName
LEFT JOIN screener_beta b ON e.symbol = b.symbol
