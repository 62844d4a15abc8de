WITH listed AS (
  SELECT trim(symbol) AS symbol, min(NULLIF(upper(trim(exchangeShortName)), '')) AS exchange
  FROM symbol_list WHERE NULLIF(upper(trim(exchangeShortName)), '') IS NOT NULL GROUP BY 1),
trading AS (SELECT DISTINCT exchange, date FROM all_valid JOIN listed USING (symbol)),
span AS (SELECT symbol, exchange, min(date) AS a, max(date) AS b FROM all_valid JOIN listed USING (symbol) GROUP BY ALL),
-- Every trading day of a symbol's span, with the number of its last usable day.
days AS (
  SELECT s.symbol, s.exchange, t.date, v.date IS NULL AS missing,
         count(v.date) OVER (PARTITION BY s.symbol ORDER BY t.date) AS since
  FROM span s JOIN trading t ON t.exchange = s.exchange AND t.date BETWEEN s.a AND s.b
  LEFT JOIN all_valid v ON v.symbol = s.symbol AND v.date = t.date)
SELECT d.symbol, d.exchange, min(d.date) AS gap_start, max(d.date) AS gap_end, count(*) AS missing_days,
       count(p.date) AS unusable_days
FROM days d LEFT JOIN (SELECT DISTINCT symbol, date FROM historical_prices) p ON p.symbol = d.symbol AND p.date = d.date
WHERE d.missing GROUP BY d.symbol, d.exchange, d.since
