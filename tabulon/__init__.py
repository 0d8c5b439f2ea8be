"""Batch and streaming analytics over delimited text and coordinate matrices, on PySpark."""

__version__ = "0.1.0"
