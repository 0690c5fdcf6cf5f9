-- Notices against the history.
-- uses: announcements_typed, dividend_yield
WITH a AS (
    SELECT stock_code, ex_dividend_date, max(rights_dividend_value) AS dividend,
           max(pre_ex_dividend_close_price) AS price
    FROM announcements_typed WHERE event_type IN ('cash', 'both') GROUP BY ALL),
h AS (
    SELECT stock_code, ex_dividend_date, max(rights_dividend_value) AS dividend,
           max(pre_ex_dividend_close_price) AS price
    FROM dividend_yield
    WHERE ex_dividend_date BETWEEN (SELECT min(ex_dividend_date) FROM a) AND (SELECT max(ex_dividend_date) FROM a)
    GROUP BY ALL)
SELECT stock_code, ex_dividend_date, a.dividend AS announced_dividend, h.dividend AS history_dividend,
       a.price AS announced_price, h.price AS history_price,
       CASE WHEN h.stock_code IS NULL THEN 'announced_only' WHEN a.stock_code IS NULL THEN 'history_only'
            WHEN a.dividend = h.dividend AND a.price = h.price THEN 'match' ELSE 'differs' END AS status
FROM a FULL JOIN h USING (stock_code, ex_dividend_date)
