"""Row-level rules implemented as Spark SQL expressions.

Each function takes and returns SQL strings. These nest freely inside ``transform`` and ``filter``
lambdas and reach the JVM in a single call, regardless of expression length. Wrap a result in
``pyspark.sql.functions.expr`` to use it as a column.
"""
