SELECT trim(symbol) AS symbol,
       CASE WHEN regexp_matches(name, '^\s*$') THEN NULL ELSE name END AS name,
       price,
       CASE WHEN regexp_matches(exchange, '^\s*$') THEN NULL ELSE exchange END AS exchange,
       NULLIF(upper(trim(exchangeShortName)), '') AS exchangeShortName,
       NULLIF(lower(trim(type)), '') AS type,
       coalesce(lower(trim(type)) = 'stock', false) AS is_stock,
       date_added
FROM symbol_list
