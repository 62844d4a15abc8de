SELECT * FROM balance_asof QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY calendarYear DESC) = 1
