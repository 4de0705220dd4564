"""Builders for row-level and aggregate SQL expressions.

Each helper takes column names or SQL expressions and returns a SQL expression, for use in
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. A SQL string reaches the JVM in one
Py4J call rather than a dozen per operator, which keeps wide feature plans fast to build.
"""
