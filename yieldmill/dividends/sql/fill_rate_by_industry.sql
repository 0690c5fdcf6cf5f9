-- Fill rates by industry and year, with subtotals.
-- uses: observed_fills, industry_members
SELECT coalesce(industry, 'all') AS industry, coalesce(ex_year, 0)::INTEGER AS ex_year, count(*) AS n_events,
       count(days) AS n_filled, count(days) / count(*) * 100 AS fill_rate, median(days::DOUBLE) AS median_days
FROM (SELECT stock_code, ex_dividend_date, coalesce(industry, 'unknown') AS industry,
             year(ex_dividend_date) AS ex_year, min(trading_days) AS days
      FROM observed_fills LEFT JOIN industry_members USING (stock_code) GROUP BY ALL)
GROUP BY ROLLUP (industry, ex_year) HAVING count(*) > 0
