"""Column expressions for time, parsing and measures, using only Spark built-in functions."""
