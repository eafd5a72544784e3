"""Shared plan inputs derived from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkscout.operators.discovery import discover
from linkscout.operators.edges import adjacency_of, count_edges, line_edges
from linkscout.sources.tables import read_table

# Default codes for single-entity plans: a hub node and a typical node.
HUB_ENTITY = "17"
FOCUS_ENTITY = "12"

# Default training cutoff (inclusive); later batches are held out.
LAST_TRAINING_BATCH = 18

DIAGNOSIS_ENDPOINT_COLS = ("first_code", "second_code")
MENTION_ENDPOINT_COLS = ("subject_code", "object_code")
FRIEND_ENDPOINT_COLS = ("user_id", "friend_id")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed edge lines and parse their endpoints."""
    return line_edges(read_table(spark, data_dir, "edge_lines"))


def edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each edge in the full edge list."""
    return count_edges(edges(spark, data_dir))


def novel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the novel pairs discovered from the full edge list."""
    return discover(edge_counts(spark, data_dir))


def create_entity_df(spark: SparkSession, entity: str) -> DataFrame:
    """Create a single-row DataFrame containing ``entity``."""
    return spark.range(0, 1, 1, 1).select(lit(entity).alias("entity"))


def friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's adjacency table, with numeric IDs."""
    return adjacency_of(
        read_table(spark, data_dir, "friendships"), *FRIEND_ENDPOINT_COLS
    )


def diagnoses_once(
    spark: SparkSession, data_dir: str, *attribute_cols: str
) -> DataFrame:
    """Read clinical observations with ``attribute_cols``, deduplicating redelivered records."""
    diagnoses = read_table(spark, data_dir, "co_diagnoses")
    return diagnoses.select(
        "obs_id", *DIAGNOSIS_ENDPOINT_COLS, *attribute_cols
    ).distinct()


def read_diagnosis_edges(
    spark: SparkSession, data_dir: str, *attribute_cols: str
) -> DataFrame:
    """Read deduplicated clinical observations as edges, dropping those with a null code."""
    complete_diagnoses = diagnoses_once(spark, data_dir, *attribute_cols).dropna(
        subset=DIAGNOSIS_ENDPOINT_COLS
    )
    return complete_diagnoses.drop("obs_id").toDF("src", "dst", *attribute_cols)
