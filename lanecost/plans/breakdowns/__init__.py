"""Queries about lanes, distances, baskets, sellers and order outcomes."""
