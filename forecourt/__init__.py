"""Forecourt turns stored classified-ad pages into analysis-ready vehicle listings on Spark."""

__version__ = "0.1.0"
