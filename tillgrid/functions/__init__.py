"""Column expressions: dates, names, money arithmetic and window functions."""
