"""Robust postal prefix geolocation and regional warehouse site selection."""
