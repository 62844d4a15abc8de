SELECT c.symbol, c.date, c.debt_to_capitalization, c.equity_to_capitalization, e.cost_of_equity,
       d.after_tax_cost_of_debt,
       c.equity_to_capitalization * e.cost_of_equity + c.debt_to_capitalization * d.after_tax_cost_of_debt AS wacc
FROM capital_structure c JOIN cost_of_equity e ON c.symbol = e.symbol JOIN cost_of_debt d ON c.symbol = d.symbol
