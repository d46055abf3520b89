"""Row-level rules, as Spark SQL expressions.

Every function here takes and returns SQL strings, so the rules compose, run inside the
JVM, and work the same in ``selectExpr``, ``where``, ``spark.sql`` and streaming queries.
"""
