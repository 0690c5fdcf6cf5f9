-- Slope and correlation on the market return.
-- uses: daily_returns
SELECT stock_code, count(*)::INTEGER AS n_days,
       CASE WHEN count(DISTINCT market_return) > 1 THEN regr_slope(stock_return, market_return) END AS beta,
       CASE WHEN count(DISTINCT market_return) > 1 AND count(DISTINCT stock_return) > 1
            THEN corr(stock_return, market_return) END AS correlation
FROM daily_returns GROUP BY stock_code HAVING count(*) >= 60
