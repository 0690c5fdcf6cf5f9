"""Statistical models of companies, returns and dividends. They are fitted on all rows, with fixed seeds."""
