"""Row-level SQL expression builders.

Each function takes and returns Spark SQL expression strings, which can be nested and passed directly
to ``selectExpr``, ``where`` or ``F.expr``. All expressions are evaluated in the JVM.
"""
