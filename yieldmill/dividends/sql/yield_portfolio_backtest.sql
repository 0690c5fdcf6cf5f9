-- Five yearly portfolios of five-year payers by yield, with their total returns.
-- uses: dividend_yield, dividend_payments, market_dates, daily_closes
WITH openings AS (
    SELECT year(record_date)::INTEGER AS hold_year, min(record_date) AS opening FROM market_dates GROUP BY ALL),
yearly AS (
    SELECT stock_code, year(ex_dividend_date) AS paid_in, avg(y.dividend_yield) AS value
    FROM dividend_yield y GROUP BY ALL),
payers AS (
    SELECT stock_code, hold_year, opening, avg(value) AS past_yield
    FROM yearly JOIN openings ON paid_in BETWEEN hold_year - 5 AND hold_year - 1
    GROUP BY ALL HAVING count(*) = 5 AND count(value) > 0),
trades AS (
    SELECT p.*, b.close_price AS purchase, max(s.record_date) AS sold_on, arg_max(s.close_price, s.record_date) AS sale
    FROM payers p
    JOIN daily_closes b ON b.stock_code = p.stock_code AND b.record_date = opening
    JOIN daily_closes s ON s.stock_code = p.stock_code AND year(s.record_date) = hold_year
    GROUP BY ALL),
held AS (
    SELECT hold_year, past_yield,
           1 + 5 * (row_number() OVER (PARTITION BY hold_year ORDER BY round(past_yield, 9) DESC, stock_code) - 1)
               // count(*) OVER (PARTITION BY hold_year) AS portfolio,
           (sale + (SELECT coalesce(sum(dividend), 0)::DOUBLE FROM dividend_payments d
                    WHERE d.stock_code = t.stock_code AND dividend > 0
                      AND ex_dividend_date > opening AND ex_dividend_date <= sold_on)) / purchase AS factor
    FROM trades t)
SELECT *, (SELECT avg(factor) FROM held h WHERE h.hold_year = r.hold_year) AS benchmark_factor,
       product(total_factor) OVER (PARTITION BY portfolio ORDER BY hold_year) AS growth
FROM (SELECT hold_year, portfolio::INTEGER AS portfolio, count(*) AS n_stocks, avg(past_yield) AS mean_yield,
             avg(factor) AS total_factor
      FROM held GROUP BY ALL) r
