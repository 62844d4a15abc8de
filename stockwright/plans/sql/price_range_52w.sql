-- Per symbol, the 52-week high and low closes and where the latest close sits between them.
WITH pr52_span AS (
  SELECT symbol, exchangeShortName, date, close FROM scoped_valid
  WHERE date > DATE '2025-12-31' AND date <= DATE '2026-12-31'
),
pr52_last AS (
  SELECT symbol, exchangeShortName, date AS latest_date, close AS latest_close FROM pr52_span
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
),
pr52_high AS (
  SELECT symbol, close AS high_52w, date AS high_date FROM pr52_span
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close DESC, date DESC) = 1
),
pr52_low AS (
  SELECT symbol, close AS low_52w, date AS low_date FROM pr52_span
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY close ASC, date DESC) = 1
)
SELECT l.symbol, l.exchangeShortName, l.latest_date, l.latest_close, h.high_52w, h.high_date, w.low_52w, w.low_date,
       CASE WHEN h.high_52w > 0 THEN (h.high_52w - l.latest_close) / h.high_52w * 100.0 END AS pct_below_high,
       CASE WHEN w.low_52w > 0 THEN (l.latest_close - w.low_52w) / w.low_52w * 100.0 END AS pct_above_low,
       l.latest_close >= h.high_52w AS at_high
FROM pr52_last l JOIN pr52_high h ON h.symbol = l.symbol JOIN pr52_low w ON w.symbol = l.symbol
