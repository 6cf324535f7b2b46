"""Accounting service requests and responses."""
