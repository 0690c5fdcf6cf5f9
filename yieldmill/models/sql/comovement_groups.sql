-- Groups of correlated stocks, by testing every pair and following every chain.
-- uses: daily_returns, industry_members
WITH RECURSIVE series AS (
    SELECT * FROM daily_returns JOIN industry_members USING (stock_code)
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= 60),
links AS (
    SELECT a.stock_code AS source, b.stock_code AS target
    FROM series a JOIN series b USING (industry, record_date)
    GROUP BY ALL HAVING count(*) >= 60 AND corr(a.stock_return, b.stock_return) BETWEEN 0.8 AND 2),
reach AS (
    SELECT DISTINCT stock_code, industry, stock_code AS member FROM series
    UNION
    SELECT stock_code, industry, target FROM reach JOIN links ON source = member)
SELECT stock_code, industry, min(member) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL
