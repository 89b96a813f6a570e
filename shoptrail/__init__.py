"""Shoptrail: a PySpark medallion lakehouse (bronze, silver, gold) for e-commerce events."""

__version__ = "0.1.0"
