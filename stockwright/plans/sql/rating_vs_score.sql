WITH d AS (
  SELECT s.symbol, v.exchangeShortName, s.total_score, r.ratingScore
  FROM company_score s JOIN decision_view v ON s.symbol = v.symbol JOIN load_ratings r ON s.symbol = r.symbol
  WHERE s.total_score IS NOT NULL AND r.ratingScore IS NOT NULL),
k AS (
  SELECT *,
         rank() OVER (PARTITION BY exchangeShortName ORDER BY total_score)
           + (count(*) OVER (PARTITION BY exchangeShortName, total_score) - 1) / 2.0 AS rs,
         rank() OVER (PARTITION BY exchangeShortName ORDER BY ratingScore)
           + (count(*) OVER (PARTITION BY exchangeShortName, ratingScore) - 1) / 2.0 AS rr
  FROM d)
SELECT exchangeShortName, count(*) AS n, CASE WHEN isnan(corr(rs, rr)) THEN NULL ELSE round(corr(rs, rr), 12) END AS spearman_rho,
       avg(total_score) FILTER (WHERE ratingScore >= 4) AS mean_score_high_rating,
       avg(total_score) FILTER (WHERE ratingScore <= 2) AS mean_score_low_rating
FROM k GROUP BY exchangeShortName
