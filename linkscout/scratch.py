"""Intermediate tables written to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from linkscout.filesystem import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Intermediate tables do not need these features, and disabling them improves size estimates.
_MINIMAL_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scoped_tables: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scoped_tables", default=None
)
_table_dirs: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="linkscout-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/linkscout/{prefix}-{uuid.uuid4().hex}"


def new_table_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or the process exits."""
    path = f"{_get_process_dir(spark)}/{uuid.uuid4().hex}"
    tracked_tables = _scoped_tables.get()
    if tracked_tables is not None:
        tracked_tables.append((spark, path))
    return path


def materialize(
    rows: DataFrame,
    session: SparkSession | None = None,
    compression: str | None = None,
    partition_by: str | None = None,
    into: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, using ``session`` if given.

    This truncates the lineage, avoids recomputation across consumers, and gives Spark an accurate
    size for planning broadcast joins. The table is deleted when the enclosing ``scratch_scope``
    exits, or on process exit if there is no scope.
    The ``partition_by`` column comes last, and filters on it benefit from partition pruning.
    Set ``into`` to a path from ``new_table_path`` to append to that table and return all its rows.
    """
    spark = session or rows.sparkSession
    path = into or new_table_path(spark)
    writer = rows.write.options(**_MINIMAL_PARQUET_OPTIONS).mode(
        "append" if into else "error"
    )
    writer.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the block.

    Also usable as a decorator. Results must be written elsewhere before the block exits.
    """
    tracked_tables: list[tuple[SparkSession, str]] = []
    token = _scoped_tables.set(tracked_tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for spark, path in tracked_tables:
            fs, located = hadoop_path(spark, path)
            fs.delete(located, True)


def _get_process_dir(spark: SparkSession) -> str:
    """Return this process's own checkpoint subdirectory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _table_dirs:
        process_dir = new_scratch_path(spark, "tables")
        atexit.register(_remove_if_reachable, *hadoop_path(spark, process_dir))
        _table_dirs[checkpoint_dir] = process_dir
    return _table_dirs[checkpoint_dir]


def _remove_if_reachable(fs, located) -> None:
    with suppress(Py4JError, ConnectionError):
        fs.delete(located, True)
