WITH j AS (
  SELECT e.symbol, e.exchangeShortName, e.calendarYear, e.ttm_eps, e._5yr_avg_eps, a.latest_price_date,
         a.latest_close_price, a._50day_avg_price, a._200day_avg_price, a._5yr_avg_price,
         a._50day_avg_price / NULLIF(e.ttm_eps, 0) AS current_pe_ratio,
         a._200day_avg_price / NULLIF(e.ttm_eps, 0) AS _200day_pe_ratio,
         a._5yr_avg_price / NULLIF(e._5yr_avg_eps, 0) AS _5year_pe_ratio,
         k.bookValuePerShare
  FROM eps_summary e JOIN price_averages a ON e.symbol = a.symbol
  LEFT JOIN latest_key_metrics k ON e.symbol = k.symbol),
f AS (
  SELECT *, (coalesce(current_pe_ratio, 0) + coalesce(_200day_pe_ratio, 0) + coalesce(_5year_pe_ratio, 0))
            / NULLIF((current_pe_ratio IS NOT NULL)::INT + (_200day_pe_ratio IS NOT NULL)::INT
                     + (_5year_pe_ratio IS NOT NULL)::INT, 0) AS final_pe_ratio,
         _50day_avg_price / NULLIF(bookValuePerShare, 0) AS pbratio
  FROM j)
SELECT symbol, exchangeShortName, calendarYear, ttm_eps, _5yr_avg_eps, latest_price_date, latest_close_price,
       _50day_avg_price, _200day_avg_price, _5yr_avg_price, current_pe_ratio, _200day_pe_ratio, _5year_pe_ratio,
       final_pe_ratio, bookValuePerShare, pbratio, final_pe_ratio * pbratio AS ratio_pe_into_pb
FROM f
