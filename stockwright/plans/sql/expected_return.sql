SELECT symbol, latest_price_date, avg_return AS true_avg_return, volatility AS std_dev,
       0.6 AS probability_true, 0.2 AS probability_positive, 0.2 AS probability_negative,
       0.6 * avg_return + 0.2 * (avg_return + volatility) + 0.2 * (avg_return - volatility) AS expected_rate_of_return
FROM return_volatility
