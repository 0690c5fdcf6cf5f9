-- Exponential averages, each folded anew over all closes so far.
-- uses: daily_closes
SELECT stock_code, record_date, close_price,
       list_reduce(closes, lambda mean, price: mean + 2 / 13 * (price - mean)) AS ema_12,
       list_reduce(closes, lambda mean, price: mean + 2 / 27 * (price - mean)) AS ema_26
FROM (SELECT *, list(close_price) OVER (PARTITION BY stock_code ORDER BY record_date) AS closes FROM daily_closes)
