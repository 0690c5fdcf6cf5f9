-- Runs of paying years.
-- uses: dividend_payments
WITH years AS (
    SELECT stock_code, year(ex_dividend_date) AS year, sum(dividend) AS paid FROM dividend_payments GROUP BY ALL)
SELECT stock_code, first_year::INTEGER AS first_year, max(year)::INTEGER AS last_year, count(*)::INTEGER AS n_years,
       sum(paid)::DECIMAL(20, 4) AS total_dividend, count(*) FILTER (paid > paid_before)::INTEGER AS n_raises
FROM (SELECT y.*, p.paid AS paid_before,
             max(y.year) FILTER (p.year IS NULL) OVER (PARTITION BY y.stock_code ORDER BY y.year) AS first_year
      FROM years y LEFT JOIN years p ON p.stock_code = y.stock_code AND p.year = y.year - 1)
GROUP BY stock_code, first_year
