SELECT p.symbol, p.quantity, g._50day_avg_price, g._200day_avg_price, g.percent_diff_in_50_200_price, g.note,
       p.quantity * g._50day_avg_price AS market_value
FROM active_positions p JOIN golden_death_cross g ON p.symbol = g.symbol
WHERE g.near_to_golden_death_cross = 'Y'
