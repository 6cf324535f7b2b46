"""Data quality checks for duplicate rows and keys."""
