"""Jobs for the brewery data lake, with one module per subject area.

A job that takes ``(spark, data_dir)`` reads its input tables from that directory and returns a DataFrame.
Jobs that write tables also take a ``lake_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module's companion ``*_sql.py`` provides reference queries in plain DuckDB SQL,
and the tests check that both implementations produce the same results.
"""
