"""Brute-force Python reference implementations for testing the Spark jobs that cannot be expressed in SQL."""
