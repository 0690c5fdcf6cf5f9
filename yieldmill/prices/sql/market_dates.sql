-- The dates on which any stock has a row, numbered.
SELECT record_date, row_number() OVER (ORDER BY record_date) AS day_index FROM stock_prices GROUP BY record_date
