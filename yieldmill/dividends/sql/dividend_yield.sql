-- The valid dividends of the history with their yields.
WITH texts AS (
    SELECT stock_code,
           regexp_replace(COLUMNS('^(ex_dividend_date|pre_ex_dividend_close_price|rights_dividend_value)$'),
                          '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS '\0'
    FROM dividend_history
    WHERE dropa IS NOT NULL AND dropb IS NOT NULL AND pre_ex_dividend_close_price != '-'),
typed AS (
    SELECT try_strptime(ex_dividend_date, '%Y/%m/%d')::DATE AS ex_dividend_date, stock_code,
           TRY_CAST(regexp_extract(replace(pre_ex_dividend_close_price, ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
                    AS DECIMAL(10, 2)) AS price,
           TRY_CAST(regexp_extract(replace(rights_dividend_value, ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
                    AS DECIMAL(10, 4)) AS dividend
    FROM texts
    WHERE regexp_full_match(ex_dividend_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
      AND TRY_CAST(replace(rights_dividend_value, ',', '') AS DOUBLE) != 0)
SELECT ex_dividend_date, stock_code, price AS pre_ex_dividend_close_price, dividend AS rights_dividend_value,
       round_even(dividend::DOUBLE / nullif(price, 0)::DOUBLE * 100 * 1000, 0) / 1000 AS dividend_yield
FROM typed WHERE year(ex_dividend_date) > 0 AND dividend IS NOT NULL
