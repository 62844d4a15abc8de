SELECT symbol, date, close, adjClose, date_added, valid, copies, loads FROM load_price_history
