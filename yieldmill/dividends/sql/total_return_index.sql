-- Equally weighted industry indexes with dividends added back.
-- uses: market_dates, daily_closes, dividend_payments, industry_members, industry_index
WITH closes AS (SELECT * FROM daily_closes JOIN market_dates USING (record_date)),
factors AS (
    SELECT c.stock_code, c.record_date, count(dividend) AS n,
           (c.close_price + coalesce(sum(dividend), 0)::DOUBLE) / p.close_price AS factor
    FROM closes c
    JOIN closes p ON p.stock_code = c.stock_code AND p.day_index = c.day_index - 1
    LEFT JOIN dividend_payments d ON d.stock_code = c.stock_code AND dividend > 0
         AND ex_dividend_date > p.record_date AND ex_dividend_date <= c.record_date
    GROUP BY c.stock_code, c.record_date, c.close_price, p.close_price),
means AS (
    SELECT industry, record_date, count(*) AS n_stocks, sum(n)::BIGINT AS n_dividends, avg(factor) AS daily_factor
    FROM factors JOIN industry_members USING (stock_code) GROUP BY ALL)
SELECT m.*, 100 * product(m.daily_factor) OVER (PARTITION BY industry ORDER BY record_date) AS index_level,
       i.index_level AS price_level
FROM means m JOIN industry_index i USING (industry, record_date)
