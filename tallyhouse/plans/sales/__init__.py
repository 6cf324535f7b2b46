"""Reports on the sales fact table."""
