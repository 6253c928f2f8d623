"""Column expressions for strings, dates and monetary amounts, using only built-in Spark functions."""
