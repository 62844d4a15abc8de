SELECT symbol, date, close, date_added FROM load_price_history WHERE valid
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
