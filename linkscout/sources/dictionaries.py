"""Readers for dictionaries stored as one JSON object per file.

A file is rejected unless it contains exactly one valid object. For duplicate keys the last value
is kept, and members with the wrong value type are skipped. Each file is read by a single task, so
split large dictionaries across many files or use a Parquet table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lower,
    posexplode,
    when,
)

from linkscout.functions.json_objects import (
    as_integer_text,
    as_text,
    as_text_list,
    parse_object_members,
    reparse_oversized,
)
from linkscout.operators.ordering import top_k_per_group
from linkscout.scratch import materialize


def read_json_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the files under ``path`` as in ``parse_files``, using each URI as the ``file_id``."""
    raw_files = spark.read.format("binaryFile").load(path)
    files = raw_files.selectExpr(
        "_metadata.file_path AS file_id", "string(content) AS body"
    )
    parsed = _parse_members(files)
    input_paths = raw_files._jdf.inputFiles()
    if parsed.filter("body IS NULL").count() == len(input_paths):
        members, rejected = _split_valid_and_rejected(parsed)
        return members, rejected.limit(0)

    # Spark lists empty files but reads no rows from them, so quarantine them explicitly.
    (members, rejected), jvm = (
        _split_valid_and_rejected(reparse_oversized(parsed)),
        spark._jvm,
    )
    paths_ds = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_paths),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    file_ids = DataFrame(paths_ds.toDF(), spark).selectExpr(
        "replace(value, ':///', ':/') file_id"
    )
    empty_files = file_ids.join(parsed, "file_id", "left_anti").selectExpr(
        "file_id", "''"
    )
    return members, rejected.union(empty_files)


def parse_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``files`` and return the valid files' JSON members and the rejected files.

    Each member row has its file's columns except ``body``, plus a ``key`` and a raw ``value``.
    """
    return _split_valid_and_rejected(reparse_oversized(_parse_members(files)))


def name_entries(members: DataFrame) -> DataFrame:
    """Return each file's lowercased names with their smallest code and count of ``spellings``."""
    value = col("value")
    with_codes = members.withColumn(
        "code", coalesce(as_text(value), as_integer_text(value))
    )
    return (
        with_codes.filter("code IS NOT NULL")
        .groupBy("file_id", lower("key").alias("name"))
        .agg(F.min("code").alias("code"), count("*").alias("spellings"))
    )


def label_entries(members: DataFrame) -> DataFrame:
    """Return codes with their lowercased labels."""
    label = lower(as_text(col("value"))).alias("label")
    return members.select("file_id", col("key").alias("code"), label).filter(
        "label IS NOT NULL"
    )


def description_entries(members: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Return codes with their description ``lines``, in order.

    A null line drops the whole entry unless ``skip_nulls`` is set.
    """
    lines = as_text_list(col("value"), skip_nulls).alias("lines")
    return members.select("file_id", col("key").alias("code"), lines).filter(
        "lines IS NOT NULL"
    )


ENTRY_READERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "names": name_entries,
    "labels": label_entries,
    "descriptions": description_entries,
}


def read_dictionary(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the files under ``path`` as one dictionary of ``names``, ``labels`` or ``descriptions``.

    A malformed file raises ``ValueError``, since a partial dictionary would give misleading
    results. When files conflict on a code, the one whose path sorts last takes precedence. Null
    description lines are skipped.
    """
    members, rejected = read_json_files(spark, path)
    first_rejected = rejected.select("file_id").first()
    if first_rejected is not None:
        raise ValueError(
            f"{first_rejected.file_id} does not hold exactly one JSON object"
        )
    if kind == "descriptions":
        entries = description_entries(members, skip_nulls=True)
    else:
        entries = ENTRY_READERS[kind](members)
    if kind != "names":
        entries = top_k_per_group(entries, ["code"], [desc("file_id")], 1)
    return materialize(entries.drop("file_id", "spellings", "rank"))


def _parse_members(files: DataFrame) -> DataFrame:
    """Parse each file into ``members``, keeping ``body`` only where parsing fails."""
    parsed = files.withColumn("members", parse_object_members("body"))
    return materialize(parsed.withColumn("body", when(isnull("members"), col("body"))))


def _split_valid_and_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    metadata_cols = parsed.drop("body", "members").columns
    members = parsed.select(*metadata_cols, posexplode("members")).select(
        *metadata_cols, "pos", as_text(col("col.key")).alias("key"), "col.value"
    )
    deduped = top_k_per_group(members, ["file_id", "key"], [desc("pos")], 1).drop(
        "pos", "rank"
    )
    return deduped, parsed.filter("members IS NULL").select(*metadata_cols, "body")
