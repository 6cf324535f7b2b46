"""Jobs that load, update and publish the sales table."""
