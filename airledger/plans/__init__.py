"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that selects the tables, measures and limits for one
analysis and passes them to the operators and jobs. Queries that write tables take an ``output``
directory, which defaults to a new one under the cluster's shared scratch directory.

Each ``_sql`` module holds DuckDB reference SQL for the module of the same base name. The library never
runs that SQL; the tests compare its results with Spark's.
"""
