"""Predefined jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Each ``*_sql`` module holds DuckDB reference queries used to test the corresponding job module.
"""
