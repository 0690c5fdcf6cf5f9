-- A stock's highest positive close of each day.
SELECT stock_code, record_date, max(closing_price) AS close_price FROM stock_prices WHERE closing_price > 0 GROUP BY ALL
