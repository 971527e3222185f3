"""Predefined analyses over a directory of Parquet tables. Each takes a SparkSession and the directory path.

Each analysis with an exact result is followed by an equivalent DuckDB query, which the tests use as a reference.
"""
