"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

They wire the operators, jobs and reports to the tables of `sources.tables` with default parameters. Queries that
write output use a new directory under `spark.checkpoint.dir` and return the data read back from it. The input
directory is never modified.
"""
