WITH j AS (
  SELECT p.exchange, r.year, p.symbol, p.cost, r.rate_of_return
  FROM active_positions p JOIN any_annual_returns r ON p.symbol = r.symbol
  WHERE r.rate_of_return IS NOT NULL),
w AS (SELECT *, cost / NULLIF(sum(cost) OVER (PARTITION BY exchange, year), 0) AS weight FROM j)
SELECT w.exchange, w.year, w.symbol, w.weight, w.rate_of_return, w.weight * w.rate_of_return AS contribution,
       w.weight * (w.rate_of_return - i.rate_of_return) AS excess_contribution
FROM w LEFT JOIN any_annual_returns i ON i.symbol = '^QMX' AND i.year = w.year
