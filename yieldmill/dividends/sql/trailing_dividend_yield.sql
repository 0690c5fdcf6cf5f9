-- The dividends of the year up to each close.
-- uses: daily_closes, dividend_payments
SELECT c.stock_code, record_date, close_price, coalesce(sum(dividend), 0)::DECIMAL(20, 4) AS trailing_dividend,
       count(dividend)::INTEGER AS n_payments, coalesce(sum(dividend), 0)::DOUBLE / close_price * 100 AS trailing_yield
FROM daily_closes c
LEFT JOIN dividend_payments d ON d.stock_code = c.stock_code AND record_date - ex_dividend_date BETWEEN 0 AND 364
GROUP BY c.stock_code, record_date, close_price
