"""Data quality checks for retail point-of-sale feeds, built on PySpark."""

__version__ = "0.1.0"
