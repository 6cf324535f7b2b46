"""Data sources and sinks: input datasets, tables, views and file areas."""
