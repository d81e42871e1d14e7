"""Data sinks: file writers, warehouse tables and validated loads."""
