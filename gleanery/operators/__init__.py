"""Transformations from DataFrames to DataFrames or models, independent of I/O paths."""
