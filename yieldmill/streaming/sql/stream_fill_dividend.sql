-- The recovery of each distinct dividend over all quotes.
-- uses: dividend_fills
SELECT DISTINCT stock_code, ex_dividend_date, pre_ex_dividend_close_price, fill_result, trading_days, fill_date
FROM dividend_fills WHERE is_default
