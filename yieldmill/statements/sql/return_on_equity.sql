-- Return on equity and its three factors.
-- uses: income_amounts
SELECT stock_code, year, profit / revenue * 100 AS net_margin, revenue / assets AS asset_turnover,
       assets / equity AS equity_multiplier, profit / equity * 100 AS return_on_equity
FROM (SELECT stock_code, year, max(net_profit::DOUBLE) AS profit, max(operating_revenue::DOUBLE) AS revenue
      FROM income_amounts WHERE quarter = 4 GROUP BY ALL)
JOIN (SELECT b.stock_code, b.year, (b.total_assets + p.total_assets)::DOUBLE / 2 AS assets,
             (b.total_equity + p.total_equity)::DOUBLE / 2 AS equity
      FROM balance_sheet b JOIN balance_sheet p ON p.stock_code = b.stock_code AND p.year = b.year - 1
      WHERE b.quarter = 4 AND p.quarter = 4
        AND b.total_assets > 0 AND p.total_assets > 0 AND b.total_equity > 0 AND p.total_equity > 0)
USING (stock_code, year)
WHERE profit IS NOT NULL AND revenue > 0
