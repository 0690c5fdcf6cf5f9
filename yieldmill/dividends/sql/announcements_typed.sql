-- The distinct typed notices.
WITH texts AS (
    SELECT stock_code, rights_or_dividend,
           regexp_replace(COLUMNS('^(ex_dividend_.*|pre_ex_dividend_close_price|rights_dividend_value)$'),
                          '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS '\0'
    FROM dividend_announcements WHERE stock_code IS NOT NULL),
parts AS (
    SELECT stock_code, rights_or_dividend,
           regexp_extract(ex_dividend_date, '^([0-9]{1,3})年([0-9]{1,2})月([0-9]{1,2})日$', ['y', 'm', 'd']) AS roc,
           regexp_extract(replace(COLUMNS('.*_price|.*_value'), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$') AS '\0'
    FROM texts)
SELECT DISTINCT stock_code,
       TRY_CAST((TRY_CAST(roc.y AS INTEGER) + 1911) || '-' || roc.m || '-' || roc.d AS DATE) AS ex_dividend_date,
       CASE rights_or_dividend WHEN '息' THEN 'cash' WHEN '權' THEN 'shares' WHEN '權息' THEN 'both' END AS event_type,
       TRY_CAST(pre_ex_dividend_close_price AS DECIMAL(10, 2)) AS pre_ex_dividend_close_price,
       TRY_CAST(ex_dividend_reference_price AS DECIMAL(10, 2)) AS ex_dividend_reference_price,
       TRY_CAST(rights_dividend_value AS DECIMAL(10, 4)) AS rights_dividend_value
FROM parts WHERE ex_dividend_date IS NOT NULL
