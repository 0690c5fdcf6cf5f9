-- The Kaplan-Meier curve of open dividends.
-- uses: observed_fills, market_dates
WITH events AS (
    SELECT days IS NOT NULL AS filled,
           coalesce(days, (SELECT 1 + count(*) FROM market_dates
                           WHERE record_date > ex_dividend_date AND record_date < bound_date))::INTEGER AS trading_day
    FROM (SELECT stock_code, ex_dividend_date, bound_date, min(trading_days) AS days FROM observed_fills GROUP BY ALL))
SELECT *, product(1 - n_filled / n_at_risk) OVER (ORDER BY trading_day) AS share_unfilled
FROM (SELECT trading_day, (SELECT count(*) FROM events l WHERE l.trading_day >= e.trading_day) AS n_at_risk,
             count(*) FILTER (filled) AS n_filled, count(*) FILTER (NOT filled) AS n_censored
      FROM events e GROUP BY trading_day)
