"""Generic table operators that take DataFrames and column names and are independent of the donor schema."""
