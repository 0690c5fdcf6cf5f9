-- Every day in the range of the quotes.
-- uses: market_dates
SELECT calendar_date,
       calendar_date IN (SELECT record_date FROM market_dates) AS is_market_date,
       (SELECT count(*) FROM market_dates WHERE record_date <= calendar_date)::INTEGER AS day_index,
       (SELECT count(DISTINCT stock_code) FROM stock_prices WHERE record_date = calendar_date) AS n_stocks,
       (SELECT min(record_date) FROM market_dates WHERE record_date > calendar_date) AS next_market_date
FROM (SELECT unnest(generate_series(min(record_date), max(record_date), INTERVAL 1 DAY))::DATE AS calendar_date
      FROM market_dates)
