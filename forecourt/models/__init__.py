"""Multiclass classifiers that are trained and scored on Spark."""
