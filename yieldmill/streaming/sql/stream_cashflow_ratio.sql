-- The stream ends with the ratios of the batch job.
-- uses: cashflow_ratio
SELECT * FROM cashflow_ratio
