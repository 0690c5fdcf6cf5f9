-- Totals of recovery under each setting.
-- uses: dividend_fills
SELECT price_column, epsilon, count(*) FILTER (fill_result) AS n_filled,
       count(*) FILTER (NOT fill_result) AS n_unfilled,
       count(*) FILTER (fill_result IS NULL) AS n_unpriced, avg(trading_days) AS mean_days
FROM dividend_fills GROUP BY ALL
