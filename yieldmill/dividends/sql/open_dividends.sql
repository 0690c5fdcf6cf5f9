-- The current dividends that no high has reached.
-- uses: dividend_yield, daily_closes, market_dates
WITH latest AS (
    SELECT stock_code, ex_dividend_date, min(pre_ex_dividend_close_price) AS target_price
    FROM dividend_yield
    WHERE stock_code IN (SELECT stock_code FROM stock_prices)
      AND ex_dividend_date <= (SELECT max(record_date) FROM market_dates)
    GROUP BY stock_code, ex_dividend_date
    QUALIFY ex_dividend_date = max(ex_dividend_date) OVER (PARTITION BY stock_code))
SELECT *, target_price::DOUBLE / last_close * 100 - 100 AS rise_needed
FROM (SELECT stock_code, ex_dividend_date,
             (SELECT 1 + count(*) FROM market_dates WHERE record_date > ex_dividend_date)::INTEGER AS days_open,
             target_price,
             (SELECT max(highest_price) FROM stock_prices p
              WHERE p.stock_code = l.stock_code AND record_date >= ex_dividend_date) AS best_high,
             (SELECT arg_max(close_price, record_date) FROM daily_closes c
              WHERE c.stock_code = l.stock_code) AS last_close
      FROM latest l)
WHERE (best_high >= target_price::DOUBLE - 0.01) IS NOT TRUE
