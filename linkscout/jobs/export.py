"""Jobs that publish discoveries with labels and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from linkscout.concurrency import run_concurrently
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, weight_desc_order
from linkscout.operators.discovery import DEFAULT_CAPS, Caps
from linkscout.operators.evidence import DEFAULT_BUNDLE, HookBundle
from linkscout.operators.ordering import with_global_rank
from linkscout.operators.ranking import (
    EXPORT_SIZE,
    label_endpoints,
    with_normalized_score,
    strongest,
)
from linkscout.operators.top_discoveries import strongest_discoveries
from linkscout.scratch import materialize, scratch_scope
from linkscout.sources.csv_export import write_export
from linkscout.sources.dictionaries import read_dictionary
from linkscout.sources.edge_list import EdgeList
from linkscout.sources.store import Replace, TableStore

RANKING = "ranking"


@scratch_scope()
def export_strongest(
    relations: DataFrame, labels: DataFrame, output: str, size: int = EXPORT_SIZE
) -> None:
    """Overwrite ``output`` with a single CSV file of the top ``size`` relations by weight."""
    top_relations = materialize(strongest(relations, size))
    # Filter the labels to the exported codes first to avoid shuffling the whole dictionary.
    export_labels = labels.join(
        top_relations.select(explode(array(*PAIR_COLUMNS)).alias("code")),
        "code",
        "left_semi",
    )
    labelled = label_endpoints(with_normalized_score(top_relations), export_labels)
    write_export(strongest(labelled, size), output)


@scratch_scope()
def export_top_discoveries(
    spark: SparkSession,
    edges: EdgeList,
    labels_path: str,
    output: str,
    size: int = EXPORT_SIZE,
    caps: Caps = DEFAULT_CAPS,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> None:
    """Export the top novel links of an edge list, with labels read from JSON files."""
    novel, labels = run_concurrently(
        spark,
        lambda: strongest_discoveries(edges.edge_counts(spark), size, caps, hooks),
        lambda: read_dictionary(spark, labels_path, "labels"),
    )
    export_strongest(novel, labels, output, size)


@scratch_scope()
def publish_ranking(relations: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Publish all relations with ranks, labels and normalized scores to the ``ranking`` table.

    The commit is atomic: readers see the previous ranking until the new one is complete.
    """
    ranked = with_normalized_score(with_global_rank(relations, weight_desc_order()))
    labelled = label_endpoints(ranked, labels).select(
        *PAIR_COLUMNS, "a_label", "b_label", WEIGHT, "score", "rank"
    )
    store = TableStore(relations.sparkSession, output)
    store.commit({RANKING: Replace(labelled)})
    return store.read(RANKING)
