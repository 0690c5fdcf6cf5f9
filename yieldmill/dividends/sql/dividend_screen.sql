-- The five-year payers with their latest figures.
-- uses: consistent_yield, observed_fills, debt_ratios, cashflow_ratio, income_ratios
SELECT stock_code, avg(avg_dividend_yield) AS mean_yield,
       (SELECT avg(fill_result::INTEGER) * 100 FROM observed_fills f WHERE f.stock_code = y.stock_code) AS fill_rate,
       (SELECT first(debt_to_assets_ratio ORDER BY year DESC, quarter DESC) FROM debt_ratios d
        WHERE d.stock_code = y.stock_code) AS debt_to_assets_ratio,
       (SELECT first(c.cashflow_ratio ORDER BY year DESC, quarter DESC) FROM cashflow_ratio c
        WHERE c.stock_code = y.stock_code) AS cashflow_ratio,
       (SELECT first(i.net_profit_margin ORDER BY year DESC, quarter DESC, i.net_profit_margin DESC)
        FROM income_ratios i WHERE i.stock_code = y.stock_code) AS net_profit_margin
FROM consistent_yield y GROUP BY stock_code
