SELECT exchangeShortName, sector, rank, symbol, total_score FROM (
  SELECT v.exchangeShortName, trim(v.sector) AS sector, s.symbol, s.total_score,
         row_number() OVER (PARTITION BY v.exchangeShortName, trim(v.sector)
                            ORDER BY s.total_score DESC, s.symbol)::INTEGER AS rank
  FROM company_score s JOIN decision_view v ON s.symbol = v.symbol
  WHERE s.total_score IS NOT NULL AND v.sector IS NOT NULL AND trim(v.sector) <> '')
WHERE rank <= 3
