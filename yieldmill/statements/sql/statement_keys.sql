-- The key of every stored statement, with its table.
SELECT 'balance_sheet' AS table_name, stock_code, year, quarter FROM balance_sheet
UNION ALL SELECT 'cashflow_statement', stock_code, year, quarter FROM cashflow_statement
UNION ALL SELECT 'income_statement', stock_code, year, quarter FROM income_statement
