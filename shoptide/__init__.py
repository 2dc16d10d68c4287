"""Behaviour, fraud, order and sales analytics for a web shop, on Spark."""

__version__ = "0.1.0"
