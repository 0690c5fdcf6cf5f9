-- Cash cover. The double is rounded by way of its shortest text.
SELECT stock_code, year, quarter, c.company_name, operating_cashflow, current_liabilities,
       coalesce(TRY_CAST((operating_cashflow::DOUBLE / nullif(current_liabilities, 0)::DOUBLE * 100)::VARCHAR
                         AS DECIMAL(20, 4)), 0) AS cashflow_ratio
FROM cashflow_statement c LEFT JOIN balance_sheet USING (stock_code, year, quarter)
WHERE year >= 103
