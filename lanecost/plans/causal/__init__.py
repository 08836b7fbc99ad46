"""Queries about the effect of free shipping on prices."""
