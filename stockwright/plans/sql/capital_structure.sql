SELECT symbol, calendarYear, date,
       CASE WHEN totalStockholdersEquity > 0 AND totalDebt IS NOT NULL
            THEN totalDebt::DOUBLE / (totalDebt + totalStockholdersEquity) END AS debt_to_capitalization,
       CASE WHEN totalStockholdersEquity > 0 AND totalDebt IS NOT NULL
            THEN totalStockholdersEquity::DOUBLE / (totalDebt + totalStockholdersEquity) END AS equity_to_capitalization,
       CASE WHEN totalStockholdersEquity > 0 AND totalDebt IS NOT NULL
            THEN totalDebt::DOUBLE / totalStockholdersEquity END AS debt_to_equity_ratio
FROM balance_latest
