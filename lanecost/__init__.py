"""Delivery economics for an online marketplace, on Apache Spark."""

__version__ = "0.2.0"
