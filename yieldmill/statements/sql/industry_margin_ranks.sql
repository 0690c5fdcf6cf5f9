-- Ranks by net margin within an industry and period.
-- uses: income_ratios, industry_members
WITH ranks AS (
    SELECT stock_code, year, quarter, industry, max(net_profit_margin) AS net_profit_margin,
           count(*) OVER (PARTITION BY industry, year, quarter)::INTEGER AS n_peers,
           rank() OVER (PARTITION BY industry, year, quarter ORDER BY max(net_profit_margin) DESC)::INTEGER
               AS margin_rank
    FROM income_ratios JOIN industry_members USING (stock_code)
    GROUP BY stock_code, year, quarter, industry)
SELECT r.*, p.margin_rank - r.margin_rank AS rank_change
FROM ranks r LEFT JOIN ranks p ON p.stock_code = r.stock_code AND p.year * 4 + p.quarter = r.year * 4 + r.quarter - 1
