"""Predefined queries over a data extract. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per table and is treated as read-only. A query that modifies tables
works on its own copy, in a new warehouse under the session's shared directory.

Each module has a matching ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
