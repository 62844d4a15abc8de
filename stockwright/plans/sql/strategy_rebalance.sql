WITH cand AS (
  SELECT s.symbol, v.exchangeShortName AS exchange, s.fundamental_score AS score
  FROM company_score s JOIN decision_view v ON s.symbol = v.symbol
  WHERE s.fundamental_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v.exchangeShortName ORDER BY s.fundamental_score DESC, s.symbol) <= 10),
pos AS (SELECT * FROM active_positions WHERE exchange IS NOT NULL),
val AS (SELECT exchange, sum(market_value) AS value FROM pos GROUP BY exchange),
tgt AS (
  SELECT c.exchange, c.symbol,
         CASE WHEN a.latest_close_price IS NULL OR a.latest_close_price <= 0 THEN 0
              ELSE floor(coalesce(val.value, 0) / 10 / a.latest_close_price) END::BIGINT AS target_quantity
  FROM cand c LEFT JOIN val ON c.exchange = val.exchange LEFT JOIN price_averages a ON c.symbol = a.symbol),
j AS (
  SELECT coalesce(t.exchange, p.exchange) AS exchange, coalesce(t.symbol, p.symbol) AS symbol,
         coalesce(p.quantity, 0)::BIGINT AS current_quantity, coalesce(t.target_quantity, 0)::BIGINT AS target_quantity
  FROM tgt t FULL JOIN pos p ON t.exchange = p.exchange AND t.symbol = p.symbol)
SELECT j.exchange, j.symbol, s.fundamental_score AS score, j.current_quantity, j.target_quantity,
       j.target_quantity - j.current_quantity AS trade
FROM j LEFT JOIN company_score s ON j.symbol = s.symbol
