SELECT symbol, exchangeShortName, marketCap,
       CASE WHEN marketCap IS NULL THEN 'unknown' WHEN marketCap >= 10e9 THEN 'large'
            WHEN marketCap >= 2e9 THEN 'mid' WHEN marketCap >= 3e8 THEN 'small' ELSE 'micro' END AS company_cap
FROM load_exchange_snapshots
