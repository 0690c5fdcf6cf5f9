-- Each close with the newest book value stored on an earlier day.
-- uses: daily_closes
SELECT c.*, year, quarter, reference_net_value AS book_value,
       CASE WHEN reference_net_value > 0 THEN close_price / reference_net_value::DOUBLE END AS price_to_book
FROM daily_closes c
LEFT JOIN balance_sheet b
    ON b.stock_code = c.stock_code AND (make_timestamp(epoch_us(created_at)) + INTERVAL 8 HOUR)::DATE < record_date
QUALIFY row_number() OVER (PARTITION BY c.stock_code, record_date ORDER BY year DESC, quarter DESC) = 1
