"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory is read-only. Queries that update a table or train a model use a fresh working directory
under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
