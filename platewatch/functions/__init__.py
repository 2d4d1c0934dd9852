"""Scalar expression helpers.

The text, date and number helpers take a Spark SQL expression (usually just a column name) and return
another. They can be nested, and their results work in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``.
None of them raises on malformed data, whether or not ANSI mode is enabled.
"""
