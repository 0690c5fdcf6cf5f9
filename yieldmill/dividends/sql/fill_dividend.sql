-- Recovery of the daily high, within a cent.
-- uses: dividend_fills
SELECT stock_code, ex_dividend_date, fill_result, trading_days FROM dividend_fills WHERE is_default
