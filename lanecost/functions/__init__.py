"""Reusable Spark SQL expression builders.

Each function takes column names or expressions and returns a SQL string for use with
``selectExpr``, ``where``, ``F.expr`` or ``spark.sql``. The expressions run in the JVM, in both batch
and streaming queries. Strings also keep plan construction fast: each needs a single Py4J call,
whereas the equivalent ``Column`` expression needs several calls per operator.
"""
