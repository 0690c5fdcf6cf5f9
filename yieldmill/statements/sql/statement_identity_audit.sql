-- The accounting identities that a statement breaks.
SELECT stock_code, year, quarter, rule_name, difference::DECIMAL(22, 2) AS difference
FROM (SELECT stock_code, year, quarter, unnest(['assets', 'liabilities', 'balance']) AS rule_name,
             unnest([total_assets - (current_assets + non_current_assets),
                     total_liabilities - (current_liabilities + non_current_liabilities),
                     total_assets - (total_liabilities + total_equity)]) AS difference
      FROM balance_sheet
      UNION ALL
      SELECT stock_code, year, quarter, unnest(['flows', 'cash']),
             unnest([net_cash_increase
                         - (operating_cashflow + investing_cashflow + financing_cashflow + exchange_rate_effect),
                     cash_end_of_period - (cash_beginning_of_period + net_cash_increase)])
      FROM cashflow_statement
      UNION ALL
      SELECT c.stock_code, c.year, c.quarter, 'carry', c.cash_beginning_of_period - p.cash_end_of_period
      FROM cashflow_statement c
      JOIN cashflow_statement p ON p.stock_code = c.stock_code AND p.year = c.year - 1 AND p.quarter = 4)
WHERE difference IS NULL OR abs(difference) > 1
