SELECT * FROM growth_years WHERE calendarYear <= 2026 AND date <= DATE '2026-12-31'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY calendarYear DESC) = 1
