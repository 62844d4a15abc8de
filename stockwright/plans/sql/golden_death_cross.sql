SELECT symbol, exchangeShortName, latest_price_date, days_50 AS days_consider_50, _50day_avg_price,
       days_200 AS days_consider_200, _200day_avg_price,
       0.9 * _200day_avg_price AS _10percentDownOf_200day, 1.1 * _200day_avg_price AS _10percentUpOf_200day,
       CASE WHEN _50day_avg_price BETWEEN 0.9 * _200day_avg_price AND 1.1 * _200day_avg_price THEN 'Y' ELSE 'N' END
         AS near_to_golden_death_cross,
       _50day_avg_price - _200day_avg_price AS price_difference,
       (_50day_avg_price - _200day_avg_price) / NULLIF(_200day_avg_price, 0) * 100 AS percent_diff_in_50_200_price,
       CASE WHEN _50day_avg_price > _200day_avg_price THEN 'golden'
            WHEN _50day_avg_price < _200day_avg_price THEN 'death' ELSE 'level' END AS note
FROM price_averages
WHERE _50day_avg_price IS NOT NULL AND _200day_avg_price IS NOT NULL
