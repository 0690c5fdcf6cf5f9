-- Equally weighted industry indexes.
-- uses: daily_returns, industry_members
SELECT *, 100 * product(daily_factor) OVER (PARTITION BY industry ORDER BY record_date) AS index_level
FROM (SELECT industry, record_date, count(*) AS n_stocks, 1 + avg(stock_return) AS daily_factor
      FROM daily_returns JOIN industry_members USING (stock_code) GROUP BY ALL)
