"""Builders for Spark SQL expression strings, for use with ``selectExpr``, ``where`` and ``F.expr``."""
