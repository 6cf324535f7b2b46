"""Statistics on quality measurements."""
