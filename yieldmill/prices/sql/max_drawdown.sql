-- The deepest fall of each stock.
-- uses: daily_closes
SELECT stock_code, fall AS max_drawdown,
       (SELECT max(record_date) FROM daily_closes c
        WHERE c.stock_code = t.stock_code AND c.record_date < t.record_date AND c.close_price = peak) AS peak_date,
       CASE WHEN fall > 0 THEN record_date END AS trough_date,
       (SELECT min(record_date) FROM daily_closes c
        WHERE c.stock_code = t.stock_code AND c.record_date > t.record_date AND c.close_price >= peak AND fall > 0)
           AS recovery_date
FROM (SELECT *, (1 - close_price / peak) * 100 AS fall
      FROM (SELECT *, max(close_price) OVER (PARTITION BY stock_code ORDER BY record_date) AS peak FROM daily_closes)
      QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY fall DESC, record_date) = 1) t
