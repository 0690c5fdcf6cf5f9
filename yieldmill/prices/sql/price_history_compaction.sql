-- The greatest quote of each stock and day.
SELECT *, count(*) OVER (PARTITION BY record_date, stock_code) AS n_rows
FROM stock_prices
QUALIFY row_number() OVER (
    PARTITION BY record_date, stock_code
    ORDER BY transaction_volume DESC, stock_name DESC, transaction_count DESC, transaction_amount DESC,
             opening_price DESC, highest_price DESC, lowest_price DESC, closing_price DESC, price_change_symbol DESC,
             price_change DESC, last_bid_price DESC, last_bid_volume DESC, last_ask_price DESC, last_ask_volume DESC,
             pe_ratio DESC, additional_info DESC) = 1
