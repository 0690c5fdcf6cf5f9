-- Single quarters, trailing years and yearly growth.
-- uses: income_amounts
WITH to_date AS (
    SELECT stock_code, year, quarter, max(TRY_CAST(operating_revenue AS DECIMAL(20, 2))) AS revenue,
           max(TRY_CAST(net_profit AS DECIMAL(20, 2))) AS net_profit, max(TRY_CAST(basic_eps AS DECIMAL(20, 2))) AS eps
    FROM income_amounts WHERE stock_code IS NOT NULL GROUP BY ALL),
alone AS (
    SELECT t.stock_code, t.year, t.quarter,
           (t.revenue - if(t.quarter = 1, 0, p.revenue))::DECIMAL(20, 2) AS revenue,
           (t.net_profit - if(t.quarter = 1, 0, p.net_profit))::DECIMAL(20, 2) AS net_profit,
           (t.eps - if(t.quarter = 1, 0, p.eps))::DECIMAL(20, 2) AS eps
    FROM to_date t LEFT JOIN to_date p ON p.stock_code = t.stock_code AND p.year = t.year AND p.quarter = t.quarter - 1)
SELECT a.*, y.*, CASE WHEN p.revenue > 0 THEN (a.revenue::DOUBLE / p.revenue::DOUBLE - 1) * 100 END AS revenue_growth
FROM alone a
LEFT JOIN alone p ON p.stock_code = a.stock_code AND p.year = a.year - 1 AND p.quarter = a.quarter,
LATERAL (SELECT if(count(revenue) = 4, sum(revenue), NULL)::DECIMAL(20, 2) AS ttm_revenue,
                if(count(eps) = 4, sum(eps), NULL)::DECIMAL(20, 2) AS ttm_eps
         FROM alone w
         WHERE w.stock_code = a.stock_code AND (a.year - w.year) * 4 + a.quarter - w.quarter BETWEEN 0 AND 3) y
