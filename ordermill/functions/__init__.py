"""Scalar functions composed from Spark built-ins, so they are evaluated in the JVM.

Each takes and returns SQL expression strings, for use in `selectExpr`, `where` or `functions.expr`. A layout expands
to thousands of expression nodes, and a string reaches the JVM in a single Py4J call, whereas `Column` objects need
several calls per node.
"""
