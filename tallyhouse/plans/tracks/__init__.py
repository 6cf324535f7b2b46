"""Reports on the music catalogue."""
