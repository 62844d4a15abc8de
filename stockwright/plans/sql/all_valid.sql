SELECT symbol, date, close FROM load_price_history WHERE valid
