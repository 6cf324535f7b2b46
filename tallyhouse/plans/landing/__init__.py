"""Jobs that operate on the file landing area."""
