SELECT symbol, rating, ratingScore, ratingRecommendation, date, date_added
FROM api_rating
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date_added DESC, date DESC, ratingScore DESC,
                                                         rating DESC, ratingRecommendation DESC) = 1
