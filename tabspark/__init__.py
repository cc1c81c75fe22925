"""Spark jobs for tabular data, from file ingestion to predictions."""

__version__ = "0.1.0"
