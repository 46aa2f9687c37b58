"""A multi-currency payment warehouse on Apache Spark."""

__version__ = "0.1.0"
