"""Per-row logic as Spark SQL expressions, for ``selectExpr``, ``where`` and ``F.expr``.

Most expressions span all 16 features. A SQL string is sent to the JVM in one call, whereas the
Column API would need hundreds.
"""
