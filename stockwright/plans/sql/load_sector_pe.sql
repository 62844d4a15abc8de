SELECT lower(trim(sector)) AS sector_key, upper(trim(exchange)) AS exchange, pe, date AS as_of_date, date_added
FROM sector_pe WHERE pe IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(trim(sector)), upper(trim(exchange))
                           ORDER BY date_added DESC, pe DESC, as_of_date DESC) = 1
