"""Batch and streaming Spark jobs for flight records and web shop visits."""

__version__ = "0.1.0"
