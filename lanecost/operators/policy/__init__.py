"""Estimate the margin impact of restricting free shipping."""
