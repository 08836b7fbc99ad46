"""Predict and explain which orders will be late or cancelled."""
