-- The recoveries whose ex-date lies inside the stock's price history.
-- uses: dividend_fills
SELECT * FROM dividend_fills
WHERE is_default AND ex_dividend_date BETWEEN first_quote_date AND (SELECT max(record_date) FROM stock_prices)
