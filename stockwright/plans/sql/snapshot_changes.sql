WITH s AS (
  SELECT symbol, date_added, price, marketCap FROM stock_screener
  QUALIFY row_number() OVER (PARTITION BY symbol, date_added
                             ORDER BY (marketCap IS NOT NULL) DESC, marketCap DESC, price DESC) = 1),
l AS (
  SELECT symbol, date_added, lag(date_added) OVER w AS prev_date_added, price, lag(price) OVER w AS prev_price,
         marketCap, lag(marketCap) OVER w AS prev_cap
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY date_added))
SELECT symbol, date_added, prev_date_added, price, prev_price,
       (price / NULLIF(prev_price, 0) - 1) * 100 AS price_change_pct,
       (marketCap::DOUBLE / NULLIF(prev_cap, 0) - 1) * 100 AS market_cap_change_pct
FROM l WHERE prev_date_added IS NOT NULL
