"""Parquet table readers and writers, and the input table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout.filesystem import require_replaceable

SCHEMAS = {
    "edge_lines": "line_id bigint, batch_no int, site string, line string",
    "friendships": "user_id bigint, friend_id bigint, created_at timestamp",
    "co_diagnoses": (
        "obs_id bigint, first_code string, second_code string, patient_id bigint, site string,"
        " finding string, gap_days int, cost decimal(10,2), note string, observed_at timestamp,"
        " received_at timestamp, _load_no int"
    ),
    "paper_mentions": (
        "mention_id bigint, paper_id bigint, subject_code string, object_code string,"
        " stance string, confidence double, published_on date, relation_identifier string,"
        " sentence string"
    ),
    "curated_relations": (
        "a_node string, b_node string, _positive_witness array<string>,"
        " _negative_witness array<string>, curator string, curated_on date, verdict boolean,"
        " _weight bigint"
    ),
    "disease_names": "name string, code string",
    "disease_labels": "code string, label string",
    "disease_descriptions": "code string, lines array<string>",
    "dictionary_files": "file_id bigint, kind string, published_at timestamp, body string",
    "search_requests": "request_id bigint, received_at timestamp, recipient string, content string",
    "request_posts": "post_id bigint, received_at timestamp, body string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``; it may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The streaming file source accepts a single file only via a glob, so wrap the name in braces.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``, even if partially written, and read it back."""
    require_replaceable(df.sparkSession, path, "parquet")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
