SELECT symbol, exchange, quantity, cost, market_value, market_value - cost AS gain,
       (market_value - cost) / NULLIF(cost, 0) * 100 AS gain_pct,
       market_value / NULLIF(sum(market_value) OVER (PARTITION BY exchange), 0) AS weight
FROM active_positions
