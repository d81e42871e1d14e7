"""Batch jobs that extract source data to files and load it into warehouse tables."""
