-- Each dividend with the end of its window and its stock's first quote.
-- uses: dividend_yield
SELECT y.*,
       coalesce((SELECT min(ex_dividend_date) FROM dividend_yield n
                 WHERE n.stock_code = y.stock_code AND n.ex_dividend_date > y.ex_dividend_date),
                (SELECT max(record_date) FROM stock_prices)) AS bound_date,
       (SELECT min(record_date) FROM stock_prices p WHERE p.stock_code = y.stock_code) AS first_quote_date
FROM dividend_yield y
