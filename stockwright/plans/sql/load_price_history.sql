SELECT r.symbol, r.date, open, high, low, close, adjClose, volume, vwap, date_added,
       (close IS NOT NULL AND close <> 0) AS valid, copies, loads
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                ORDER BY date_added DESC, (close IS NOT NULL) DESC, close DESC, adjClose DESC, open DESC,
                         high DESC, low DESC, volume DESC, vwap DESC) AS rn
      FROM historical_prices) r
JOIN (SELECT symbol, date, count(*) AS copies, count(DISTINCT date_added) AS loads
      FROM historical_prices GROUP BY symbol, date) c ON r.symbol = c.symbol AND r.date = c.date
WHERE rn = 1
