-- Counts of repeated and impossible quotes.
SELECT stock_code, count(*) AS n_rows, count(DISTINCT record_date) AS n_days,
       count(DISTINCT record_date) FILTER (n_versions > 1) AS n_conflict_days,
       count(*) FILTER (closing_price IS NULL) AS n_no_close,
       count(*) FILTER (opening_price <= 0 OR highest_price <= 0 OR lowest_price <= 0 OR closing_price <= 0)
           AS n_not_positive,
       count(*) FILTER (highest_price < lowest_price OR opening_price > highest_price OR closing_price > highest_price
                        OR opening_price < lowest_price OR closing_price < lowest_price) AS n_bad_range
FROM stock_prices
JOIN (SELECT stock_code, record_date, count(*) AS n_versions FROM (SELECT DISTINCT * FROM stock_prices) GROUP BY ALL)
USING (stock_code, record_date)
GROUP BY stock_code
