-- The stream ends with the table of the batch load.
-- uses: daily_prices_load
SELECT * FROM daily_prices_load
