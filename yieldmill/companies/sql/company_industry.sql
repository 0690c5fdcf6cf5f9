-- Companies with the names of their industries.
SELECT c.report_date, c.stock_code, c.company_abbreviation, i.industry_name, i.industry_code
FROM company_info c JOIN industry i ON c.industry = i.industry_code
