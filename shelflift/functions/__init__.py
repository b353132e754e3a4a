"""Column expressions for dates, exact money arithmetic, statistics and CSV parsing."""
