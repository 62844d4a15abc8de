SELECT trim(symbol) AS symbol, beta FROM stock_screener
QUALIFY row_number() OVER (PARTITION BY trim(symbol) ORDER BY date_added DESC, (beta IS NOT NULL) DESC, beta DESC) = 1
