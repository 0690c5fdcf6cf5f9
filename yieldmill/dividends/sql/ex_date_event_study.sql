-- Mean returns around ex-dates.
-- uses: dividend_payments, market_dates, daily_returns
SELECT (day_index - day_zero)::INTEGER AS day_offset, count(*) AS n_events, avg(stock_return) AS mean_return,
       avg(stock_return - market_return) AS mean_excess_return
FROM (SELECT stock_code, (SELECT min(day_index) FROM market_dates WHERE record_date >= ex_dividend_date) AS day_zero
      FROM dividend_payments WHERE ex_dividend_date >= (SELECT min(record_date) FROM market_dates))
JOIN daily_returns USING (stock_code)
WHERE day_index - day_zero BETWEEN -5 AND 20
GROUP BY ALL
