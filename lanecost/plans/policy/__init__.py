"""Queries that project the impact of changing the free-shipping policy."""
