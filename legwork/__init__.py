"""Build documented punctuality tables from flight-leg files using standard Apache Spark."""

__version__ = "0.1.0"
