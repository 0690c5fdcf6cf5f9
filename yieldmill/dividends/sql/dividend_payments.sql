-- The highest dividend of each stock and ex-date.
-- uses: dividend_yield
SELECT stock_code, ex_dividend_date, max(rights_dividend_value) AS dividend FROM dividend_yield GROUP BY ALL
