"""Shared corpus utilities: table schemas, row keys, staging and batched text processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextvars import copy_context
from functools import reduce, wraps
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkscout.llm.words import split_batches
from linkscout.operators.ordering import top_k_per_group
from linkscout.scratch import materialize, scratch_scope
from linkscout.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def coalesce_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def content_hash(text: Column | str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, treating null as empty."""
    return unhex(sha2(coalesce_empty(text), 256))


def row_key() -> Column:
    """Build a non-null ``key`` that identifies documents even if ``doc_id`` is null or duplicated.

    Rows with the same id and text share a key, and therefore get the same result.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("version")).alias("key")


def to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Convert each document to a ``key`` and a ``doc`` struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("doc"))


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Each task shuffles only one row for a hot key."""
    return top_k_per_group(rows, keys, order_by or keys, 1, rank="_rank").drop("_rank")


def null_safe_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, in a form that lets Spark split skewed keys."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(and_, [equal_null(*pair) for pair in key_aliases.items()])
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def staged(
    rows: DataFrame,
    compression: str | None = None,
    partition_by: str | None = None,
    into: str | None = None,
) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up their shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(
            rows, compression=compression, partition_by=partition_by, into=into
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to stage its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(staged, step(*args, **kwargs))

    return wrapper


def map_texts(
    rows: DataFrame,
    batch_fn: Callable[..., Sequence],
    derived_schema: str,
    *arg_cols: str,
) -> DataFrame:
    """Replace ``text`` and ``arg_cols`` with the columns in the DDL string ``derived_schema``.

    ``batch_fn`` receives a few megabytes of texts at a time, as UTF-8 bytes with null as empty,
    plus one list per column in ``arg_cols``. It returns one sequence per derived column.
    """
    passthrough_fields = [
        field for field in rows.schema if field.name not in ("text", *arg_cols)
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(derived_schema)])
    derived_types = to_arrow_schema(schema).types[len(passthrough_fields) :]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            derived = batch_fn(
                *[batch[name].to_pylist() for name in ("text", *arg_cols)]
            )
            columns = [
                *(batch[field.name] for field in passthrough_fields),
                *map(pa.array, derived, derived_types),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return rows.withColumn("text", expr("nvl(binary(text), X'')")).mapInArrow(
        map_batches, schema
    )
