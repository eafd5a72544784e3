"""Predefined analyses of a data directory: functions of ``(spark, data_dir)`` returning a DataFrame.

A data directory holds the Parquet tables declared in ``linkscout.sources.tables``. Plans that write
tables or models use a new directory under ``spark.checkpoint.dir``; call the underlying job to
choose the output path. Each module has a companion ``_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
