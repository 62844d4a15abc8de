-- Valid closes up to the as-of date of symbols in scope.
SELECT p.symbol, s.exchangeShortName, p.date, p.close
FROM load_price_history p JOIN scope s ON p.symbol = s.symbol
WHERE p.valid AND p.date <= DATE '2026-12-31'
