"""Jobs that build relation tables from edge lists and observation tables.

Each job overwrites its output and returns the written table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkscout.functions.pairs import DEFAULT_CAP, PAIR_COLUMNS, WEIGHT
from linkscout.operators.discovery import (
    DEFAULT_CAPS,
    Caps,
    candidate_relations,
    discover,
    known_relations,
    novel_relations,
)
from linkscout.operators.evidence import (
    DEFAULT_BUNDLE,
    NEGATIVE_WITNESS_COL,
    NO_HOOKS,
    POSITIVE_WITNESS_COL,
    HookBundle,
    Hooks,
)
from linkscout.operators.ranking import with_link_descriptions
from linkscout.operators.relations import build_relations
from linkscout.operators.top_discoveries import strongest_links
from linkscout.scratch import scratch_scope
from linkscout.sources.edge_list import EdgeList
from linkscout.sources.tables import write_table


@dataclass(frozen=True)
class ObservationSpec:
    """An observation table, its endpoint columns and the aggregates to compute per pair."""

    table: DataFrame
    source: str
    target: str
    aggregates: Sequence[str] = (WEIGHT,)

    def relations(self, hooks: Hooks, cap: int | None) -> DataFrame:
        """Aggregate the observations into one relation per pair."""
        return build_relations(
            self.table,
            self.source,
            self.target,
            hooks,
            cap=cap,
            aggregates=self.aggregates,
        )


def write_edges(spark: SparkSession, edges: EdgeList, output: str) -> DataFrame:
    """Write each well-formed line with its endpoints, and quarantine malformed lines."""
    return write_table(edges.edges(spark), output)


@scratch_scope()
def write_known_relations(
    spark: SparkSession,
    edges: EdgeList,
    output: str,
    hooks: Hooks = NO_HOOKS,
    cap: int | None = DEFAULT_CAP,
) -> DataFrame:
    """Write the known relations derived from an edge list's direct edges."""
    return write_table(known_relations(edges.edge_counts(spark), hooks, cap), output)


@scratch_scope()
def write_candidate_relations(
    spark: SparkSession,
    edges: EdgeList,
    output: str,
    hooks: Hooks = NO_HOOKS,
    cap: int | None = DEFAULT_CAP,
) -> DataFrame:
    """Write the candidate relations derived from an edge list's two-hop walks."""
    return write_table(
        candidate_relations(edges.edge_counts(spark), hooks, cap), output
    )


@scratch_scope()
def write_novel_pairs(
    spark: SparkSession,
    edges: EdgeList,
    output: str,
    hooks: HookBundle = DEFAULT_BUNDLE,
    caps: Caps = DEFAULT_CAPS,
) -> DataFrame:
    """Write the node pairs that are two hops apart but have no known relation."""
    return write_table(discover(edges.edge_counts(spark), hooks, caps), output)


@scratch_scope()
def write_relations(
    observations: ObservationSpec,
    output: str,
    hooks: Hooks = NO_HOOKS,
    cap: int | None = DEFAULT_CAP,
) -> DataFrame:
    """Write one relation per pair in an arbitrary observation table."""
    return write_table(observations.relations(hooks, cap), output)


@scratch_scope()
def write_novel_relations(
    known: ObservationSpec,
    candidates: ObservationSpec,
    output: str,
    hooks: HookBundle = DEFAULT_BUNDLE,
    caps: Caps = DEFAULT_CAPS,
) -> DataFrame:
    """Write the relations from ``candidates`` that are not established by ``known``."""
    novel = novel_relations(
        known.relations(hooks.known, caps.known),
        candidates.relations(hooks.for_candidates, caps.candidate),
        hooks,
    )
    return write_table(novel, output)


def read_relations(spark: SparkSession, path: str) -> DataFrame:
    """Read a relation table and validate that it has the pair columns and both witness columns."""
    relations = spark.read.parquet(path)
    missing = [
        name
        for name in (*PAIR_COLUMNS, POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL)
        if name not in relations.columns
    ]
    if missing:
        raise ValueError(f"{path} is no relation table: it lacks {', '.join(missing)}")
    return relations


def write_novel_from_tables(
    spark: SparkSession,
    known: str,
    candidates: str,
    output: str,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> DataFrame:
    """Write novel relations from two stored relation tables, without the source observations."""
    tables = read_relations(spark, known), read_relations(spark, candidates)
    return write_table(novel_relations(*tables, hooks), output)


@scratch_scope()
def write_top_links(
    edge_counts: DataFrame,
    descriptions: DataFrame,
    output: str,
    caps: Caps = DEFAULT_CAPS,
) -> DataFrame:
    """Write each entity's top novel links with descriptions, sorted for lookup by entity."""
    links = with_link_descriptions(
        strongest_links(edge_counts, caps=caps), descriptions
    )
    return write_table(links.orderBy("entity", "rank"), output)
