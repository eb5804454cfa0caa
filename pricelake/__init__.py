"""A Spark warehouse for weekly fuel prices: from raw CSV files to validated marts and analytics."""

__version__ = "0.1.0"
