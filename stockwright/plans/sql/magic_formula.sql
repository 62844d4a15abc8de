-- Earnings-yield and ROIC ranks of in-scope non-ETF stocks within each exchange.
WITH mf_income AS (
  SELECT symbol, cy AS calendarYear, operatingIncome
  FROM (SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS cy,
               row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                                  ORDER BY date_added DESC NULLS LAST, acceptedDate DESC NULLS LAST, date DESC NULLS LAST,
                                           operatingIncome DESC NULLS LAST) AS rn
        FROM income_statement WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL)
  WHERE rn = 1 AND (date IS NULL OR date <= DATE '2026-12-31')
),
mf_balance AS (
  SELECT symbol, cy AS calendarYear, netDebt
  FROM (SELECT *, TRY_CAST(trim(calendarYear) AS INTEGER) AS cy,
               row_number() OVER (PARTITION BY symbol, TRY_CAST(trim(calendarYear) AS INTEGER)
                                  ORDER BY date_added DESC NULLS LAST, acceptedDate DESC NULLS LAST, date DESC NULLS LAST,
                                           netDebt DESC NULLS LAST) AS rn
        FROM balance_sheet WHERE TRY_CAST(trim(calendarYear) AS INTEGER) IS NOT NULL)
  WHERE rn = 1 AND (date IS NULL OR date <= DATE '2026-12-31')
),
mf_latest AS (
  SELECT symbol, calendarYear, operatingIncome FROM mf_income
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY calendarYear DESC) = 1
),
mf_rows AS (
  SELECT s.symbol, s.exchangeShortName, l.calendarYear, l.operatingIncome AS ebit,
         x.marketCap + b.netDebt AS enterprise_value,
         l.operatingIncome::DOUBLE / NULLIF(x.marketCap + b.netDebt, 0) AS earnings_yield,
         k.roic::DOUBLE AS roic
  FROM scope s
  JOIN load_exchange_snapshots x ON x.symbol = s.symbol
  JOIN mf_latest l ON l.symbol = s.symbol
  LEFT JOIN mf_balance b ON b.symbol = s.symbol AND b.calendarYear = l.calendarYear
  LEFT JOIN latest_key_metrics k ON k.symbol = s.symbol
  WHERE NOT x.isEtf AND x.marketCap > 0
),
mf_ranked AS (
  SELECT *, rank() OVER (PARTITION BY exchangeShortName ORDER BY earnings_yield DESC) AS earnings_yield_rank,
         rank() OVER (PARTITION BY exchangeShortName ORDER BY roic DESC) AS roic_rank
  FROM mf_rows WHERE ebit > 0 AND enterprise_value > 0 AND roic IS NOT NULL
)
SELECT symbol, exchangeShortName, calendarYear, ebit, enterprise_value, earnings_yield, roic,
       earnings_yield_rank, roic_rank, earnings_yield_rank + roic_rank AS combined_rank,
       rank() OVER (PARTITION BY exchangeShortName ORDER BY earnings_yield_rank + roic_rank) AS magic_rank
FROM mf_ranked
