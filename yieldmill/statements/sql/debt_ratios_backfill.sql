-- The ratios of all quarters before the last one finished on the default run date.
-- uses: debt_ratios
SELECT * FROM debt_ratios WHERE year * 10 + quarter <= 1132
