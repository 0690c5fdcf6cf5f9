-- Yearly mean yields of the stocks that paid in all five years up to the default run date.
-- uses: dividend_yield
SELECT date_trunc('year', ex_dividend_date)::TIMESTAMP AS format_year, stock_code,
       avg(y.dividend_yield) AS avg_dividend_yield
FROM dividend_yield y
WHERE year(ex_dividend_date) BETWEEN 2020 AND 2024
  AND stock_code IN (SELECT stock_code FROM dividend_yield WHERE year(ex_dividend_date) BETWEEN 2020 AND 2024
                     GROUP BY stock_code HAVING count(DISTINCT year(ex_dividend_date)) = 5)
GROUP BY ALL
