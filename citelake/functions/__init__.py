"""Scalar transformations as Spark SQL expressions.

Every function takes a SQL expression string, usually a column name, and returns a SQL expression
string for ``selectExpr``, ``where``, ``expr`` or ``spark.sql``. A 43-column projection built this
way needs one JVM call per column, and nothing here runs Python per row.
"""
