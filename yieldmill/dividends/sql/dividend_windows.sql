-- The quotes in each dividend's window.
-- uses: dividend_bounds
SELECT d.stock_code, ex_dividend_date, bound_date, first_quote_date IS NOT NULL AS is_priced,
       count(DISTINCT record_date)::INTEGER AS n_days,
       max(highest_price) AS window_high, min(lowest_price) AS window_low
FROM dividend_bounds d
LEFT JOIN stock_prices p ON p.stock_code = d.stock_code
    AND (record_date = ex_dividend_date OR record_date > ex_dividend_date AND record_date < bound_date)
GROUP BY ALL
