"""Card-transaction warehousing and fraud screening on Apache Spark."""

__version__ = "0.1.0"
