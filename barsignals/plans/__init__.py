"""Predefined queries and jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist output write to ``output_dir``, or by default to a new workspace in the shared directory; the data
directory is never modified. Each module has a ``_sql`` counterpart with reference queries for DuckDB. These are
written independently of the library code, and the tests compare the results of the two.
"""
