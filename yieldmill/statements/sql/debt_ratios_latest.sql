-- The ratios of the last quarter finished before the default run date.
-- uses: debt_ratios
SELECT * FROM debt_ratios WHERE year = 113 AND quarter = 3
