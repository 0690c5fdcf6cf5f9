-- Each dividend's recovery under every setting, by searching all quotes in its window.
-- uses: dividend_bounds, market_dates
SELECT *, CASE WHEN first_quote_date IS NOT NULL THEN fill_date IS NOT NULL END AS fill_result,
       CASE WHEN fill_date IS NOT NULL THEN (
           SELECT 1 + count(*) FROM market_dates WHERE record_date > ex_dividend_date AND record_date <= fill_date
       )::INTEGER END AS trading_days,
       price_column = 'highest_price' AND epsilon = 0.01 AS is_default
FROM (SELECT *, (SELECT min(record_date) FROM stock_prices p
                 WHERE p.stock_code = d.stock_code
                   AND (record_date = ex_dividend_date OR record_date > ex_dividend_date AND record_date < bound_date)
                   AND if(price_column = 'highest_price', highest_price, closing_price)
                       >= pre_ex_dividend_close_price::DOUBLE - epsilon::DOUBLE) AS fill_date
      FROM (SELECT *, unnest([0, 0.01, 0.05])::DECIMAL(4, 2) AS epsilon
            FROM (SELECT *, unnest(['highest_price', 'closing_price']) AS price_column FROM dividend_bounds)) d)
