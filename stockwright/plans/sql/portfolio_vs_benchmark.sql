WITH h AS (
  SELECT p.exchange, r.year, sum(p.cost * r.rate_of_return) / NULLIF(sum(p.cost), 0) AS portfolio_return,
         count(*) AS holdings_used
  FROM active_positions p JOIN any_annual_returns r ON p.symbol = r.symbol
  WHERE r.rate_of_return IS NOT NULL
  GROUP BY p.exchange, r.year)
SELECT h.exchange, h.year, h.portfolio_return, i.rate_of_return AS index_return,
       h.portfolio_return - i.rate_of_return AS excess_return, h.holdings_used
FROM h LEFT JOIN any_annual_returns i ON i.symbol = '^QMX' AND i.year = h.year
