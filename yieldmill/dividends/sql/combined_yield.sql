-- The best row of each stock and ex-date among the crawled dividends and the stored cash notices.
-- uses: dividend_yield, announcements_typed
SELECT stock_code, ex_dividend_date, pre_ex_dividend_close_price, rights_dividend_value,
       round_even(rights_dividend_value::DOUBLE / nullif(pre_ex_dividend_close_price, 0)::DOUBLE * 100 * 1000, 0) / 1000
           AS dividend_yield,
       source
FROM (SELECT *, 'history' AS source FROM dividend_yield
      UNION ALL BY NAME
      SELECT *, 'notice' AS source FROM announcements_typed WHERE event_type = 'cash')
WHERE rights_dividend_value > 0
QUALIFY row_number() OVER (
    PARTITION BY stock_code, ex_dividend_date
    ORDER BY coalesce(pre_ex_dividend_close_price > 0, false) DESC, source, rights_dividend_value DESC,
             pre_ex_dividend_close_price DESC NULLS LAST) = 1
