-- The quarters of a company's span that lack a statement.
-- uses: statement_keys
SELECT stock_code, year, quarter,
       bool_or(table_name IS NOT DISTINCT FROM 'balance_sheet') AS has_balance,
       bool_or(table_name IS NOT DISTINCT FROM 'cashflow_statement') AS has_cashflow,
       bool_or(table_name IS NOT DISTINCT FROM 'income_statement') AS has_income
FROM (SELECT stock_code, (n // 4)::INTEGER AS year, (n % 4 + 1)::INTEGER AS quarter
      FROM (SELECT stock_code, unnest(range(min(year * 4 + quarter - 1), max(year * 4 + quarter))) AS n
            FROM statement_keys WHERE stock_code IS NOT NULL GROUP BY stock_code))
LEFT JOIN statement_keys USING (stock_code, year, quarter)
GROUP BY stock_code, year, quarter HAVING count(DISTINCT table_name) < 3
