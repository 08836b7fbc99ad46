"""Queries that update stored tables in a scratch workspace and return the result."""
