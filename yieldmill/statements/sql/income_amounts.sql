-- The income amounts that ratios use, as bare digits, or null where the text is not a number.
SELECT stock_code, year, quarter,
       nullif(regexp_extract(
           replace(regexp_replace(
               COLUMNS('^(operating_revenue|operating_cost|operating_profit|net_profit|basic_eps)$'),
               '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), ',', ''),
           '^[+-]?[0-9]+(\.[0-9]+)?$'), '') AS '\0'
FROM income_statement
