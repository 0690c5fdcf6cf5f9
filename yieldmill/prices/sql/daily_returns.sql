-- Returns between consecutive market dates, with the mean of all stocks.
-- uses: market_dates, daily_closes
WITH closes AS (SELECT * FROM daily_closes JOIN market_dates USING (record_date))
SELECT *, avg(stock_return) OVER (PARTITION BY record_date) AS market_return
FROM (SELECT c.stock_code, c.record_date, c.day_index, c.close_price / p.close_price - 1 AS stock_return
      FROM closes c JOIN closes p ON p.stock_code = c.stock_code AND p.day_index = c.day_index - 1)
