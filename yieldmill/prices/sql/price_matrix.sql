-- Each stock's highs on all market dates.
-- uses: market_dates
SELECT stock_code, list(high ORDER BY record_date) AS highs, count(high)::INTEGER AS n_priced
FROM (SELECT stock_code, unnest((SELECT list(record_date) FROM market_dates)) AS record_date
      FROM (SELECT DISTINCT stock_code FROM stock_prices))
LEFT JOIN (SELECT stock_code, record_date, max(highest_price) AS high FROM stock_prices GROUP BY ALL)
USING (stock_code, record_date)
GROUP BY stock_code
