-- The industry of each company that has one.
SELECT DISTINCT stock_code, industry FROM company_info WHERE industry IS NOT NULL
