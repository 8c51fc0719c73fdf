"""Shared Spark SQL expression builders.

Each function takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``expr``.
They use only built-in functions, and each complete expression is passed to Spark in a single call.
"""
