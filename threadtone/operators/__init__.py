"""Reusable operators that take and return DataFrames and do not depend on input paths."""
