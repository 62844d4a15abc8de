WITH v AS (
  SELECT symbol, exchangeShortName, trim(sector) AS sector, final_pe_ratio, pbratio
  FROM decision_view WHERE sector IS NOT NULL AND trim(sector) <> ''),
m AS (
  SELECT exchangeShortName, sector,
         quantile_cont(final_pe_ratio, 0.5) FILTER (WHERE final_pe_ratio > 0) AS sector_median_pe,
         quantile_cont(pbratio, 0.5) FILTER (WHERE pbratio > 0) AS sector_median_pb, count(*) AS peers
  FROM v GROUP BY exchangeShortName, sector),
r AS (
  SELECT v.*, m.sector_median_pe, m.sector_median_pb, m.peers,
         CASE WHEN v.final_pe_ratio > 0 THEN v.final_pe_ratio / NULLIF(m.sector_median_pe, 0) END AS pe_vs_sector,
         CASE WHEN v.pbratio > 0 THEN v.pbratio / NULLIF(m.sector_median_pb, 0) END AS pb_vs_sector
  FROM v JOIN m ON v.exchangeShortName = m.exchangeShortName AND v.sector = m.sector)
SELECT symbol, exchangeShortName, sector, final_pe_ratio, sector_median_pe, pe_vs_sector, pbratio, sector_median_pb,
       pb_vs_sector, peers,
       CASE WHEN pe_vs_sector IS NOT NULL THEN row_number() OVER (
         PARTITION BY exchangeShortName, sector, pe_vs_sector IS NULL ORDER BY pe_vs_sector, symbol) END::INTEGER
         AS cheapness_rank
FROM r
