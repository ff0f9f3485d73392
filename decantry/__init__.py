"""Migrate legacy records to a relational model on Spark and verify that no data was lost."""

__version__ = "0.2.0"
