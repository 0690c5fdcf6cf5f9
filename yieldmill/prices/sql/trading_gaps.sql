-- Runs of market dates without a close.
-- uses: market_dates, daily_closes
SELECT stock_code, min(record_date) AS gap_start, max(record_date) AS gap_end, count(*)::INTEGER AS n_days,
       max(record_date) < (SELECT max(record_date) FROM market_dates) AS resumed
FROM (SELECT s.stock_code, m.record_date,
             day_index - row_number() OVER (PARTITION BY s.stock_code ORDER BY day_index) AS run
      FROM (SELECT stock_code, min(record_date) AS first_date FROM daily_closes GROUP BY ALL) s
      JOIN market_dates m ON m.record_date > first_date
      ANTI JOIN daily_closes c ON c.stock_code = s.stock_code AND c.record_date = m.record_date)
GROUP BY stock_code, run
