"""Queries that clean the export, build the item fact table and run data quality checks."""
