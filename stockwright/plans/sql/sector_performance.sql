-- Per exchange, sector and year: annual returns of the sector's non-ETF stocks and its best stock.
WITH sp_rows AS (
  SELECT r.symbol, r.exchangeShortName, x.sector, r.year, r.rate_of_return
  FROM annual_returns r JOIN load_exchange_snapshots x ON x.symbol = r.symbol
  WHERE r.rate_of_return IS NOT NULL AND NOT x.isEtf AND x.sector IS NOT NULL
),
sp_best AS (
  SELECT exchangeShortName, sector, year, symbol AS best_symbol
  FROM sp_rows
  QUALIFY row_number() OVER (PARTITION BY exchangeShortName, sector, year
                             ORDER BY rate_of_return DESC, symbol DESC) = 1
)
SELECT g.exchangeShortName, g.sector, g.year, g.stocks, g.mean_return, g.lowest_return, g.highest_return,
       g.pct_positive, b.best_symbol
FROM (SELECT exchangeShortName, sector, year, count(*) AS stocks, avg(rate_of_return) AS mean_return,
             min(rate_of_return) AS lowest_return, max(rate_of_return) AS highest_return,
             count(*) FILTER (WHERE rate_of_return > 0)::DOUBLE / count(*) * 100.0 AS pct_positive
      FROM sp_rows GROUP BY exchangeShortName, sector, year) g
JOIN sp_best b ON b.exchangeShortName = g.exchangeShortName AND b.sector = g.sector AND b.year = g.year
