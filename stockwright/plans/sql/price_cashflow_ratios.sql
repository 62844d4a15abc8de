SELECT c.symbol, c.date AS latest_cash_flow_date, c.calendarYear, c.freeCashFlow, c.operatingCashFlow,
       a._50day_avg_price, a.latest_price_date, s.outstandingShares,
       a._50day_avg_price * s.outstandingShares AS outstanding_share_total_price,
       a._50day_avg_price * s.outstandingShares / NULLIF(c.freeCashFlow, 0) AS price_fcf_ratio,
       a._50day_avg_price * s.outstandingShares / NULLIF(c.operatingCashFlow, 0) AS price_ocf_ratio
FROM cash_flow_latest c JOIN price_averages a ON c.symbol = a.symbol
JOIN load_shares_float s ON c.symbol = s.symbol
