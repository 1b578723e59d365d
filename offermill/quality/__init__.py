"""Validation, profiling and comparison of logs and datasets, with findings as DataFrames."""
