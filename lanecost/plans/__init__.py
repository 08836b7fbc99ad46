"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is either the output directory of a refresh or a directory of ``<table>.parquet`` inputs.
Queries that can be expressed in plain SQL have an equivalent DuckDB ``.sql`` file next to their code.
"""
