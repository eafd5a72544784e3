"""Plans that convert observation tables into canonical pairs and per-pair aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout import rules
from linkscout.functions import pairs
from linkscout.functions.pairs import DEFAULT_CAP, PAIR_COLUMNS, WEIGHT
from linkscout.jobs.discovery import ObservationSpec, write_relations
from linkscout.operators import relations
from linkscout.operators.edges import node_ids, table_edges
from linkscout.operators.evidence import drop_witness_columns
from linkscout.plans.inputs import (
    DIAGNOSIS_ENDPOINT_COLS,
    FRIEND_ENDPOINT_COLS,
    MENTION_ENDPOINT_COLS,
)
from linkscout.scratch import new_scratch_path
from linkscout.sources.tables import read_table


def table_edge_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each paper mention to a directed edge from subject to object."""
    return table_edges(
        read_table(spark, data_dir, "paper_mentions"), *MENTION_ENDPOINT_COLS
    )


def node_id_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship's integer IDs alongside the string node IDs used in relations."""
    friendships_df = read_table(spark, data_dir, "friendships")
    return friendships_df.select(
        *FRIEND_ENDPOINT_COLS, *node_ids(friendships_df, *FRIEND_ENDPOINT_COLS)
    )


def attribute_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clinical observation attributes exposed to hooks and aggregates."""
    diagnoses_df = read_table(spark, data_dir, "co_diagnoses")
    return diagnoses_df.select(
        *relations.get_public_attributes(diagnoses_df, *DIAGNOSIS_ENDPOINT_COLS)
    )


def canonical_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship's IDs alongside its direction-independent canonical pair."""
    friendships_df = read_table(spark, data_dir, "friendships")
    return friendships_df.select(
        *FRIEND_ENDPOINT_COLS,
        *relations.canonical_pair(friendships_df, *FRIEND_ENDPOINT_COLS),
    )


def relation_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable relation ID for each paper mention."""
    mentions_df = relations.canonicalize(
        read_table(spark, data_dir, "paper_mentions"), *MENTION_ENDPOINT_COLS
    )
    return mentions_df.select("mention_id", pairs.relation_id())


def canonical_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical pair, relation ID and public attributes of each clinical observation."""
    canonical_df = relations.canonicalize(
        read_table(spark, data_dir, "co_diagnoses"), *DIAGNOSIS_ENDPOINT_COLS
    )
    return canonical_df.select(
        *PAIR_COLUMNS, pairs.relation_id(), *canonical_df.drop(*PAIR_COLUMNS).columns
    )


def build_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one relation per diagnosis pair, with the sites that confirmed it or ruled it out."""
    observation_spec = ObservationSpec(
        read_table(spark, data_dir, "co_diagnoses"), *DIAGNOSIS_ENDPOINT_COLS
    )
    return write_relations(
        observation_spec,
        new_scratch_path(spark, "relations"),
        rules.clinical_findings(),
    )


def pair_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagnosis pair with the attributes of its earliest observation."""
    diagnoses_df = read_table(spark, data_dir, "co_diagnoses")
    earliest_df = relations.build_relations(
        diagnoses_df,
        *DIAGNOSIS_ENDPOINT_COLS,
        aggregates=(),
        first_by=["observed_at", "obs_id"],
    )
    return drop_witness_columns(earliest_df)


def pair_named_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost, gap days, observation time and site for pairs observed fewer than 100 times."""
    aggregate_names = [
        "_sum_cost",
        "_avg_gap_days",
        "_count_gap_days",
        "_min_observed_at",
        "_max_site",
    ]
    return _aggregate_diagnosis_pairs(spark, data_dir, *aggregate_names, cap=100)


def pair_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations of each diagnosis pair."""
    return _aggregate_diagnosis_pairs(spark, data_dir, WEIGHT)


def pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cost for each diagnosis pair."""
    return _aggregate_diagnosis_pairs(spark, data_dir, "_sum_cost")


def pair_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of days between the two diagnoses of each pair."""
    return _aggregate_diagnosis_pairs(spark, data_dir, "_avg_gap_days")


def pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations with a non-null note for each diagnosis pair."""
    return _aggregate_diagnosis_pairs(spark, data_dir, "_count_note")


def pair_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest observation timestamp for each diagnosis pair."""
    return _aggregate_diagnosis_pairs(spark, data_dir, "_min_observed_at")


def pair_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum cost for each diagnosis pair."""
    return _aggregate_diagnosis_pairs(spark, data_dir, "_max_cost")


def weight_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis pairs and their weights, keeping only weights below 100."""
    return _aggregate_diagnosis_pairs(spark, data_dir, WEIGHT, cap=100)


def _aggregate_diagnosis_pairs(
    spark: SparkSession, data_dir: str, *names: str, cap: int = DEFAULT_CAP
) -> DataFrame:
    diagnoses_df = read_table(spark, data_dir, "co_diagnoses")
    aggregated_df = relations.build_relations(
        diagnoses_df, *DIAGNOSIS_ENDPOINT_COLS, cap=cap, aggregates=names
    )
    return aggregated_df.select(*PAIR_COLUMNS, *names)
