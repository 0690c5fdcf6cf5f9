-- Crawled closes that differ from the stored close of the market date before the ex-date.
-- uses: dividend_yield, daily_closes, market_dates
SELECT DISTINCT stock_code, ex_dividend_date, pre_ex_dividend_close_price AS crawled_close, record_date,
       close_price AS stored_close
FROM (SELECT *, (SELECT max(record_date) FROM market_dates WHERE record_date < ex_dividend_date) AS record_date
      FROM dividend_yield WHERE ex_dividend_date <= (SELECT max(record_date) FROM market_dates))
JOIN daily_closes USING (stock_code, record_date)
WHERE pre_ex_dividend_close_price IS DISTINCT FROM TRY_CAST(close_price::VARCHAR AS DECIMAL(10, 2))
