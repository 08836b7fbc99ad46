"""Render conversations as training text with a loss mask, using compiled chat templates."""
