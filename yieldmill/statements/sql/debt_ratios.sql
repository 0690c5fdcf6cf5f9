-- Debt and current ratio of every balance sheet.
SELECT stock_code, year, quarter,
       coalesce(TRY_CAST(round_even(debt * 100, 0) / 100 AS DECIMAL(20, 2)), 0) AS debt_to_assets_ratio,
       coalesce(TRY_CAST(round_even(liquidity * 100, 0) / 100 AS DECIMAL(20, 2)), 0) AS current_ratio
FROM (SELECT *, total_liabilities::DOUBLE / nullif(total_assets, 0)::DOUBLE * 100 AS debt,
                current_assets::DOUBLE / nullif(current_liabilities, 0)::DOUBLE * 100 AS liquidity
      FROM balance_sheet)
