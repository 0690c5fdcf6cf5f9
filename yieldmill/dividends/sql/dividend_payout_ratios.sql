-- Each year's dividends against the earnings per share of the year before.
-- uses: dividend_payments, income_amounts
SELECT *, CASE WHEN eps > 0 THEN dividend::DOUBLE / eps::DOUBLE * 100 END AS payout_ratio, dividend <= eps AS is_covered
FROM (SELECT stock_code, year(ex_dividend_date)::INTEGER AS ex_year, sum(dividend)::DECIMAL(20, 4) AS dividend
      FROM dividend_payments GROUP BY ALL)
JOIN (SELECT stock_code, year + 1912 AS ex_year, max(TRY_CAST(basic_eps AS DECIMAL(20, 2))) AS eps
      FROM income_amounts WHERE quarter = 4 GROUP BY ALL)
USING (stock_code, ex_year)
