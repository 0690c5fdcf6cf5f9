-- The periods of each statement table.
-- uses: statement_keys
SELECT table_name, year, quarter, count(*) AS n_rows, count(DISTINCT stock_code) AS n_companies,
       row_number() OVER (PARTITION BY table_name ORDER BY year DESC, quarter DESC)::INTEGER AS recency
FROM statement_keys WHERE year >= 103 GROUP BY table_name, year, quarter
