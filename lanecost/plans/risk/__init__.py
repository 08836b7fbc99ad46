"""Queries that train, apply and evaluate the risk model."""
