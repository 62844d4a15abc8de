SELECT symbol, outstandingShares, floatShares, freeFloat, date, date_added
FROM shares_float WHERE outstandingShares IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date_added DESC, date DESC, outstandingShares DESC,
                                                         floatShares DESC, freeFloat DESC) = 1
