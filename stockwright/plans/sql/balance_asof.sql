SELECT * FROM load_balance_sheet WHERE date IS NULL OR date <= DATE '2026-12-31'
