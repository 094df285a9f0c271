"""Data sources and sinks: log directories, warehouse tables, CSV files and scratch storage."""
