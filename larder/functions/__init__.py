"""Row-level rules as Spark SQL expressions.

Every function takes column names or SQL expressions and returns a SQL string for ``selectExpr``,
``where`` or ``expr``. The expressions run in the JVM and do not fail on invalid data in ANSI mode.
"""
