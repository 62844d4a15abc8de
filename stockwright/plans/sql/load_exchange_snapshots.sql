SELECT s.symbol,
       CASE WHEN regexp_matches(companyName, '^\s*$') THEN NULL ELSE companyName END AS companyName,
       NULLIF(upper(trim(exchangeShortName)), '') AS exchangeShortName,
       NULLIF(trim(sector), '') AS sector, NULLIF(trim(industry), '') AS industry,
       marketCap, beta, price, isEtf, isActivelyTrading, s.date_added, c.snapshot_count
FROM (SELECT *, trim(symbol) AS symbol FROM stock_screener
      QUALIFY row_number() OVER (PARTITION BY trim(symbol)
              ORDER BY date_added DESC, (marketCap IS NOT NULL) DESC, marketCap DESC, companyName DESC,
                       exchangeShortName DESC, sector DESC, industry DESC, beta DESC, price DESC) = 1) s
JOIN (SELECT trim(symbol) AS symbol, count(DISTINCT date_added) AS snapshot_count
      FROM stock_screener GROUP BY trim(symbol)) c ON s.symbol = c.symbol
