-- The stocks of each table that have no known industry.
-- uses: statement_keys, company_industry, industry_members
SELECT table_name, stock_code, count(*) AS n_rows,
       CASE WHEN stock_code IN (SELECT stock_code FROM industry_members) THEN 'unknown_industry'
            WHEN stock_code IN (SELECT stock_code FROM company_info) THEN 'no_industry'
            ELSE 'unregistered' END AS reason
FROM (SELECT table_name, stock_code FROM statement_keys
      UNION ALL SELECT 'stock_prices', stock_code FROM stock_prices
      UNION ALL SELECT 'dividend_history', stock_code FROM dividend_history)
ANTI JOIN company_industry USING (stock_code)
WHERE stock_code IS NOT NULL
GROUP BY table_name, stock_code
