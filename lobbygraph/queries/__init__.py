"""Predefined queries that run each operator and job on a data directory, called as ``(spark, data_dir)``.

The directory contains the tables defined in ``lobbygraph.sources.tables``. Queries write any files to a
new directory under the session's checkpoint directory. Each module has a companion ``_sql`` module with
independent DuckDB SQL reference implementations, which the tests compare against.
"""
