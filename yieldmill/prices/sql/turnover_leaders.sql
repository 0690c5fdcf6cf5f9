-- Each day's ten most traded stocks.
SELECT record_date, row_number() OVER (PARTITION BY record_date ORDER BY amount DESC, stock_code)::INTEGER AS place,
       stock_code, amount, amount / sum(amount) OVER (PARTITION BY record_date) * 100 AS market_share
FROM (SELECT record_date, stock_code, max(transaction_amount) AS amount FROM stock_prices GROUP BY ALL)
WHERE amount > 0
QUALIFY place <= 10
