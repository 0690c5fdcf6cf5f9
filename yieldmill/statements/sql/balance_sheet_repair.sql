-- Missing amounts derived one at a time. The list holds current, non-current and total assets, the same three
-- for liabilities, and equity; an identity is the places of a total and its two parts.
WITH RECURSIVE steps AS (
    SELECT stock_code, year, quarter, stored, [nullif(x, 0) FOR x IN stored] AS known, 0 AS step
    FROM (SELECT *, [current_assets, non_current_assets, total_assets, current_liabilities, non_current_liabilities,
                     total_liabilities, total_equity]::DECIMAL(22, 2)[] AS stored FROM balance_sheet)
    UNION ALL
    SELECT stock_code, year, quarter, stored,
           [coalesce(known[place], CASE place WHEN used[1] THEN known[used[2]] + known[used[3]]
                                              WHEN used[2] THEN known[used[1]] - known[used[3]]
                                              WHEN used[3] THEN known[used[1]] - known[used[2]] END)
            FOR place IN range(1, 8)]::DECIMAL(22, 2)[], step + 1
    FROM (SELECT *, [places FOR places IN [[3, 1, 2], [6, 4, 5], [3, 6, 7]]
                     IF list_count(list_select(known, places)) = 2][1] AS used FROM steps)
    WHERE used IS NOT NULL
), judged AS (
    SELECT *, list_count(known) = 7
              AND greatest(abs(known[3] - known[1] - known[2]), abs(known[6] - known[4] - known[5]),
                           abs(known[3] - known[6] - known[7])) <= 1
              AND len([1 FOR place IN range(1, 7) IF coalesce(stored[place], 0) = 0 AND known[place] < 0]) = 0
              AS settled
    FROM steps
    QUALIFY step = max(step) OVER (PARTITION BY stock_code, year, quarter)
), mended AS (
    SELECT *, len([1 FOR place IN range(1, 8) IF a[place] IS DISTINCT FROM stored[place]])::INTEGER AS n_changed,
           a[6]::DOUBLE / nullif(a[3], 0)::DOUBLE * 100 AS debt,
           a[1]::DOUBLE / nullif(a[4], 0)::DOUBLE * 100 AS liquidity
    FROM (SELECT *, if(settled, known, stored) AS a FROM judged)
)
SELECT stock_code, year, quarter, a[1] AS current_assets, a[2] AS non_current_assets, a[3] AS total_assets,
       a[4] AS current_liabilities, a[5] AS non_current_liabilities, a[6] AS total_liabilities, a[7] AS total_equity,
       CASE WHEN NOT settled THEN 'unresolved' WHEN n_changed > 0 THEN 'repaired' ELSE 'sound' END AS status, n_changed,
       coalesce(TRY_CAST(round_even(debt * 100, 0) / 100 AS DECIMAL(20, 2)), 0) AS debt_to_assets_ratio,
       coalesce(TRY_CAST(round_even(liquidity * 100, 0) / 100 AS DECIMAL(20, 2)), 0) AS current_ratio
FROM mended
