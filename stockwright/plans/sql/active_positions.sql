SELECT trim(symbol) AS symbol, min(upper(trim(exchange))) AS exchange, sum(quantity) AS quantity,
       sum(quantity * investment_price) AS cost, sum(quantity * latest_price) AS market_value
FROM portfolio_stocks
WHERE latest_price IS NOT NULL AND latest_price <> 0 AND trim(symbol) IS NOT NULL
GROUP BY trim(symbol)
