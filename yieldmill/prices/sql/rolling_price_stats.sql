-- Moving means, volatility and the yearly high.
-- uses: daily_closes
SELECT stock_code, record_date, close_price,
       CASE WHEN count(*) OVER last_20 = 20 THEN avg(close_price) OVER last_20 END AS mean_20,
       CASE WHEN count(*) OVER last_60 = 60 THEN avg(close_price) OVER last_60 END AS mean_60,
       CASE WHEN count(change) OVER last_20 = 20 THEN stddev_samp(change) OVER last_20 END AS volatility_20,
       max(close_price) OVER (PARTITION BY stock_code ORDER BY record_date RANGE INTERVAL 364 DAY PRECEDING) AS high_365
FROM (SELECT *, close_price / lag(close_price) OVER (PARTITION BY stock_code ORDER BY record_date) - 1 AS change
      FROM daily_closes)
WINDOW last_20 AS (PARTITION BY stock_code ORDER BY record_date ROWS 19 PRECEDING),
       last_60 AS (PARTITION BY stock_code ORDER BY record_date ROWS 59 PRECEDING)
