"""Bank data jobs, implemented as functions that take DataFrames and paths."""
