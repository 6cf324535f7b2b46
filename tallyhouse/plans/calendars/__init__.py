"""Date dimensions whose range is derived from the data."""
