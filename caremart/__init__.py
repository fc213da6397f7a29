"""A dimensional warehouse on access to hospital care, built on PySpark."""

__version__ = "0.1.0"
