-- Each close times the factors of all later dividends.
-- uses: daily_closes, dividend_yield
SELECT c.stock_code, record_date, close_price, coalesce(product(factor), 1) AS adjustment,
       close_price * coalesce(product(factor), 1) AS adjusted_close
FROM daily_closes c
LEFT JOIN (SELECT stock_code, ex_dividend_date,
                  min(1 - rights_dividend_value::DOUBLE / pre_ex_dividend_close_price::DOUBLE) AS factor
           FROM dividend_yield
           WHERE rights_dividend_value > 0 AND rights_dividend_value < pre_ex_dividend_close_price
             AND ex_dividend_date <= (SELECT max(record_date) FROM stock_prices)
           GROUP BY ALL) d ON d.stock_code = c.stock_code AND ex_dividend_date > record_date
GROUP BY c.stock_code, record_date, close_price
