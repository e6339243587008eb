"""Click prediction on large advertising logs, as PySpark jobs."""

__version__ = "0.1.0"
