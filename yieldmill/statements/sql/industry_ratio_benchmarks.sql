-- Quartiles of the debt ratio by period and industry.
-- uses: industry_members
SELECT year, quarter, coalesce(industry, 'all') AS industry, count(*) AS n_companies,
       quantile_cont(ratio, 0.25) AS p25, quantile_cont(ratio, 0.5) AS p50, quantile_cont(ratio, 0.75) AS p75,
       sum(total_liabilities)::DOUBLE / sum(total_assets)::DOUBLE * 100 AS weighted_ratio
FROM (SELECT year, quarter, coalesce(industry, 'unknown') AS industry, total_liabilities, total_assets,
             total_liabilities::DOUBLE / total_assets::DOUBLE * 100 AS ratio
      FROM balance_sheet LEFT JOIN industry_members USING (stock_code)
      WHERE total_assets > 0 AND total_liabilities IS NOT NULL)
GROUP BY year, quarter, ROLLUP (industry)
