SELECT c.symbol, s.exchangeShortName, c.calendarYear, -c.dividendsPaid AS dividends_paid, i.netIncome AS net_income,
       CASE WHEN i.netIncome > 0 THEN (-c.dividendsPaid)::DOUBLE / i.netIncome END AS payout_ratio,
       sh.outstandingShares,
       (-c.dividendsPaid)::DOUBLE / NULLIF(sh.outstandingShares, 0) AS dividend_per_share,
       a.latest_close_price,
       (-c.dividendsPaid)::DOUBLE / NULLIF(sh.outstandingShares, 0) / NULLIF(a.latest_close_price, 0) * 100
         AS dividend_yield
FROM cash_flow_latest c JOIN scope s ON c.symbol = s.symbol
LEFT JOIN income_asof i ON c.symbol = i.symbol AND c.calendarYear = i.calendarYear
LEFT JOIN load_shares_float sh ON c.symbol = sh.symbol
LEFT JOIN price_averages a ON c.symbol = a.symbol
