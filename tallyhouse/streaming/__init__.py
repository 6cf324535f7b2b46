"""Structured Streaming utilities for updating tables incrementally."""
