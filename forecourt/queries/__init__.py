"""Predefined queries. Each takes a SparkSession and a directory of tables and returns a DataFrame."""
