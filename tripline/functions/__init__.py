"""Column expressions: dates, exact sums and rounding, row ids."""
