-- Spearman's correlation of each ratio, as known at a month's end, with the growth over the next month.
-- uses: adjusted_prices, trailing_dividend_yield, debt_ratios, cashflow_ratio
WITH ends AS (
    SELECT *, date_trunc('month', record_date) AS month FROM adjusted_prices
    WHERE record_date IN (SELECT max(record_date) FROM stock_prices GROUP BY date_trunc('month', record_date))
), growths AS (
    SELECT a.stock_code, a.record_date AS month_end, round(b.adjusted_close / a.adjusted_close, 9) AS growth,
           epoch_us(a.record_date::TIMESTAMP - INTERVAL 8 HOUR) AS day_start
    FROM ends a JOIN ends b ON b.stock_code = a.stock_code AND b.month = a.month + INTERVAL 1 MONTH
), debts AS (
    FROM growths JOIN balance_sheet USING (stock_code) JOIN debt_ratios USING (stock_code, year, quarter)
    WHERE epoch_us(created_at) < day_start
    QUALIFY row_number() OVER (PARTITION BY stock_code, month_end ORDER BY year DESC, quarter DESC) = 1
), covers AS (
    SELECT month_end, growth, r.cashflow_ratio
    FROM growths JOIN cashflow_ratio r USING (stock_code) JOIN balance_sheet b USING (stock_code, year, quarter)
    JOIN cashflow_statement c USING (stock_code, year, quarter)
    WHERE epoch_us(b.created_at) < day_start AND epoch_us(c.created_at) < day_start
    QUALIFY row_number() OVER (PARTITION BY stock_code, month_end ORDER BY year DESC, quarter DESC) = 1
), pairs AS (
    SELECT month_end, growth, 'debt_to_assets_ratio' AS ratio_name, debt_to_assets_ratio::DOUBLE AS ratio FROM debts
    UNION ALL SELECT month_end, growth, 'current_ratio', current_ratio::DOUBLE FROM debts
    UNION ALL SELECT month_end, growth, 'cashflow_ratio', cashflow_ratio::DOUBLE FROM covers
    UNION ALL SELECT month_end, growth, 'trailing_yield', round(trailing_yield, 9)
    FROM growths JOIN trailing_dividend_yield USING (stock_code) WHERE record_date = month_end
), ranks AS (
    SELECT month_end, ratio_name, (rank() OVER by_ratio + count(*) OVER by_ratio) / 2 AS x,
           (rank() OVER by_growth + count(*) OVER by_growth) / 2 AS y
    FROM pairs WHERE ratio != 0
    WINDOW by_ratio AS (PARTITION BY month_end, ratio_name ORDER BY ratio),
           by_growth AS (PARTITION BY month_end, ratio_name ORDER BY growth)
)
SELECT month_end, ratio_name, count(*) AS n_stocks,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS rank_correlation
FROM ranks GROUP BY ALL HAVING count(*) >= 3
