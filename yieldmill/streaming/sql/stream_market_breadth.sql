-- Rising and falling stocks and turnover of each day.
SELECT record_date, count(DISTINCT stock_code) AS n_stocks,
       count(DISTINCT stock_code) FILTER (price_change_symbol = 'plus') AS n_up,
       count(DISTINCT stock_code) FILTER (price_change_symbol = 'minus') AS n_down,
       coalesce(sum(transaction_amount) FILTER (place = 1), 0) AS turnover
FROM (SELECT *, row_number() OVER (PARTITION BY record_date, stock_code ORDER BY transaction_amount DESC) AS place
      FROM stock_prices)
GROUP BY record_date
