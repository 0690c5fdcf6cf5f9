-- Monthly bars from the positive values of each day.
SELECT stock_code, date_trunc('month', record_date)::DATE AS month_start,
       arg_min(o, record_date) AS open_price, max(h) AS high_price, min(l) AS low_price,
       arg_max(c, record_date) AS close_price, coalesce(sum(v), 0) AS volume, coalesce(sum(a), 0) AS amount,
       count(c)::INTEGER AS n_days
FROM (SELECT stock_code, record_date,
             max(opening_price) FILTER (opening_price > 0) AS o, max(highest_price) FILTER (highest_price > 0) AS h,
             min(lowest_price) FILTER (lowest_price > 0) AS l, max(closing_price) FILTER (closing_price > 0) AS c,
             max(transaction_volume) FILTER (transaction_volume > 0) AS v,
             max(transaction_amount) FILTER (transaction_amount > 0) AS a
      FROM stock_prices GROUP BY ALL)
GROUP BY ALL
