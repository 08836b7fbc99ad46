"""Queries about corridors, the pairs of product category and customer state."""
