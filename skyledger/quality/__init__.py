"""Data quality checks, mart contracts and profiling of input data issues."""
