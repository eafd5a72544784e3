"""Plans that audit input data quality and evaluate discovery results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from linkscout.functions.lists import item_count
from linkscout.functions.pairs import pair_of
from linkscout.operators import audits, evaluation
from linkscout.operators.edges import count_edges
from linkscout.operators.evidence import NEGATIVE_WITNESS_COL, POSITIVE_WITNESS_COL
from linkscout.plans import inputs
from linkscout.plans.inputs import LAST_TRAINING_BATCH, MENTION_ENDPOINT_COLS
from linkscout.sources.tables import read_table


def weight_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pairs dropped by the cap on either side, and those that look novel as a result."""
    return evaluation.capped_pairs(inputs.edge_counts(spark, data_dir))


def cap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discovery results for caps from 2 to 10000 and with no cap."""
    caps = [2, 10, 100, 1000, 10_000, None]
    return evaluation.compare_caps(inputs.edge_counts(spark, data_dir), caps)


def discovery_backtest(
    spark: SparkSession, data_dir: str, last_batch: int = LAST_TRAINING_BATCH
) -> DataFrame:
    """Count the links discovered from batches up to ``last_batch`` that appear in later batches."""
    edges = inputs.edges(spark, data_dir)
    counts = count_edges(
        edges.withColumn("past", edges.batch_no <= last_batch), ["past"]
    )
    train, holdout = (
        counts.filter(condition).drop("past") for condition in ("past", "NOT past")
    )
    return evaluation.backtest(train, holdout, depths=[10, 100, 1000, 5000])


def edge_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input lines that would fail discovery or distort its results, per batch and site."""
    lines, labels = (
        read_table(spark, data_dir, name) for name in ("edge_lines", "disease_labels")
    )
    return audits.feed_quality(lines, labels, by=["batch_no", "site"])


def node_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's degrees and the walks through it, to identify the dominant hubs."""
    return audits.degree_profile(inputs.edge_counts(spark, data_dir))


def dictionary_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes that lack a searchable name, label or description, or are not in the graph."""
    dictionaries = ["disease_names", "disease_labels", "disease_descriptions"]
    return audits.dictionary_gaps(
        inputs.edge_counts(spark, data_dir),
        *[read_table(spark, data_dir, name) for name in dictionaries],
    )


def evidence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs with conflicting evidence across clinics, papers and curators."""
    clinic_votes = inputs.read_diagnosis_edges(spark, data_dir, "finding").select(
        *pair_of("src", "dst"), _vote("finding", "confirmed", "ruled_out").alias("vote")
    )
    mentions = read_table(spark, data_dir, "paper_mentions").dropna(
        subset=MENTION_ENDPOINT_COLS
    )
    stance = when(
        isnotnull("paper_id"), _vote("stance", "supports", "refutes")
    ).otherwise(0)
    paper_votes = mentions.select(
        *pair_of(*MENTION_ENDPOINT_COLS), "paper_id", stance.alias("vote")
    ).distinct()
    curated = read_table(spark, data_dir, "curated_relations")
    curated_votes = curated.withColumn(
        "vote", item_count(POSITIVE_WITNESS_COL) - item_count(NEGATIVE_WITNESS_COL)
    )
    return audits.conflicting_pairs(
        clinic_net=clinic_votes, paper_net=paper_votes, curated_net=curated_votes
    )


def _vote(column: str, positive_value: str, negative_value: str) -> Column:
    return (
        when(col(column) == positive_value, 1)
        .when(col(column) == negative_value, -1)
        .otherwise(0)
    )
