"""Domain-independent table operators that take and return DataFrames."""
