"""Scalar SQL expression helpers.

Each takes and returns Spark SQL expression strings, for use with `where`, `selectExpr` and `columns.alias_exprs`.
They use only built-in functions, and their results are independent of the session time zone and ANSI mode.
"""
