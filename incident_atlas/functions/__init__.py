"""Column expressions that use only Spark's built-in functions.

Each function takes its inputs as SQL strings, usually column names, and returns a ``Column``. Longer
expressions are written in SQL because PySpark calls into the JVM several times for every ``Column`` operator.
"""
