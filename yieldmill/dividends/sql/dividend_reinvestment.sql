-- A board lot compounded dividend by dividend, in whole ten-thousandths.
-- uses: dividend_yield
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY ex_dividend_date) AS n
    FROM (SELECT stock_code, ex_dividend_date, (rights_dividend_value * 10000)::HUGEINT AS paid,
                 ((pre_ex_dividend_close_price - rights_dividend_value) * 10000)::HUGEINT AS cost
          FROM dividend_yield
          WHERE rights_dividend_value > 0 AND rights_dividend_value < pre_ex_dividend_close_price
          QUALIFY row_number() OVER (PARTITION BY stock_code, ex_dividend_date ORDER BY paid DESC, cost DESC) = 1)),
holdings AS (
    SELECT DISTINCT stock_code, 0::BIGINT AS n, 0::HUGEINT AS bought, 1000::HUGEINT AS held, 0::HUGEINT AS cash
    FROM steps
    UNION ALL
    SELECT s.stock_code, s.n, (cash + held * paid) // cost, held + (cash + held * paid) // cost,
           (cash + held * paid) % cost
    FROM holdings h JOIN steps s ON s.stock_code = h.stock_code AND s.n = h.n + 1)
SELECT stock_code, ex_dividend_date, bought::BIGINT AS shares_bought, held::BIGINT AS shares_held,
       (cash::BIGINT * 0.0001)::DECIMAL(20, 4) AS cash_left
FROM holdings JOIN steps USING (stock_code, n)
