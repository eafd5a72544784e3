"""Plans that update stored tables incrementally instead of recomputing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscout import rules
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT
from linkscout.jobs.dictionaries import revise_labels, initialize_labels
from linkscout.jobs.history import backfill_history
from linkscout.jobs.refresh import CHANGES, add_edges, withdraw_edges
from linkscout.jobs.relation_store import (
    merge_observations,
    relations_with_actions,
    initialize_relations,
)
from linkscout.operators.edges import line_edges
from linkscout.operators.evidence import NEGATIVE_WITNESS_COL, POSITIVE_WITNESS_COL
from linkscout.plans import inputs
from linkscout.scratch import new_scratch_path
from linkscout.sources.store import TableStore
from linkscout.sources.tables import read_table

WITHDRAWN_SITE = "north_quay"


def relation_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the clinical observations into a copy of the curated relations."""
    store = TableStore(spark, new_scratch_path(spark, "relation-store"))
    initialize_relations(store, read_table(spark, data_dir, "curated_relations"))
    observations = inputs.read_diagnosis_edges(spark, data_dir, "site", "finding")
    merge_observations(
        store, observations, "src", "dst", rules.clinical_findings(), "co_diagnoses"
    )
    merged = relations_with_actions(store)
    return merged.select(
        *PAIR_COLUMNS,
        POSITIVE_WITNESS_COL,
        NEGATIVE_WITNESS_COL,
        "curator",
        WEIGHT,
        "action",
    )


def label_dictionary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the label revision files to a copy of the label dictionary."""
    store = TableStore(spark, new_scratch_path(spark, "label-store"))
    initialize_labels(store, read_table(spark, data_dir, "disease_labels"))
    files = read_table(spark, data_dir, "dictionary_files")
    return revise_labels(store, files.filter("kind = 'labels'"))


def incremental_novel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the novel pairs from earlier batches, apply the latest batch and return the changes."""
    lines = read_table(spark, data_dir, "edge_lines")
    latest_batch = lines.agg(F.max("batch_no")).first()[0] or 0
    store = TableStore(spark, new_scratch_path(spark, "discovery-store"))
    add_edges(
        store,
        line_edges(lines.filter(lines.batch_no < latest_batch)),
        f"batches before {latest_batch}",
    )
    add_edges(
        store,
        line_edges(lines.filter(lines.batch_no == latest_batch)),
        f"batch {latest_batch}",
    )
    return store.read(CHANGES)


def edge_retraction_refresh(
    spark: SparkSession, data_dir: str, site: str = WITHDRAWN_SITE
) -> DataFrame:
    """Store all novel pairs, retract one site's edges and return the changes."""
    edges = inputs.edges(spark, data_dir)
    store = TableStore(spark, new_scratch_path(spark, "discovery-store"))
    add_edges(store, edges, "all batches")
    withdraw_edges(store, edges.filter(edges.site == site), site)
    return store.read(CHANGES)


def discovery_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the known, candidate and novel pair counts as of each batch."""
    return backfill_history(
        read_table(spark, data_dir, "edge_lines"), new_scratch_path(spark, "history")
    )
