-- All ratios of a company and period, with its industry.
-- uses: debt_ratios, cashflow_ratio, income_ratios, industry_members
SELECT stock_code, year, quarter, industry_name, debt_to_assets_ratio, current_ratio, c.cashflow_ratio,
       gross_profit_margin, operating_profit_margin, net_profit_margin, earnings_per_share
FROM debt_ratios
FULL JOIN cashflow_ratio c USING (stock_code, year, quarter)
FULL JOIN (SELECT stock_code, year, quarter, max(COLUMNS('.*_margin|earnings_per_share')) AS '\0'
           FROM income_ratios WHERE stock_code IS NOT NULL GROUP BY ALL) USING (stock_code, year, quarter)
LEFT JOIN industry_members m USING (stock_code)
LEFT JOIN industry i ON m.industry = i.industry_code
