-- Per exchange and trading day: symbols above their 50-close mean, advancers and decliners.
WITH mb_days AS (
  SELECT exchangeShortName, date, close,
         count(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n,
         sum(close::DECIMAL(24, 6)) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
           AS total,
         lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev
  FROM scoped_valid
)
SELECT exchangeShortName, date, count(*) AS symbols,
       count(*) FILTER (WHERE n = 50) AS with_full_window,
       count(*) FILTER (WHERE n = 50 AND close::DECIMAL(24, 6) * n > total) AS above_mean,
       count(*) FILTER (WHERE close > prev) AS advancers,
       count(*) FILTER (WHERE close < prev) AS decliners,
       count(*) FILTER (WHERE n = 50 AND close::DECIMAL(24, 6) * n > total)::DOUBLE
         / NULLIF(count(*) FILTER (WHERE n = 50), 0) * 100.0 AS pct_above_mean
FROM mb_days
GROUP BY exchangeShortName, date
