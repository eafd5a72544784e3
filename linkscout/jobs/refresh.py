"""Incremental refresh of stored discoveries as edges are added and withdrawn.

The store holds ``edges`` (edge counts, also indexed by target as ``edges_by_target``), ``pairs``
(edge and walk counts, including capped pairs, which may fall below the cap again), ``novel``, and
``changes`` (the latest delivery's changes to ``novel``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnull,
    max_by,
    raise_error,
    when,
)

from linkscout.functions.columns import coalesce_zero, union_by_name
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, pair_of
from linkscout.operators.discovery import DEFAULT_CAPS, Caps
from linkscout.operators.edges import count_edges
from linkscout.operators.skew import tile_rows
from linkscout.operators.walks import (
    compute_pair_count_deltas,
    pair_counts,
    compute_route_deltas,
    clip_counts,
)
from linkscout.scratch import materialize, scratch_scope
from linkscout.sources.store import Change, Replace, TableStore, Upsert

EDGES = "edges"
EDGES_BY_TARGET = "edges_by_target"
PAIRS = "pairs"
NOVEL = "novel"
CHANGES = "changes"

# Rough lower bound on the number of pairs affected by one changed edge.
_PAIRS_PER_EDGE = 10


@scratch_scope()
def add_edges(
    store: TableStore, edges: DataFrame, delivery: str, caps: Caps = DEFAULT_CAPS
) -> bool:
    """Add edges to the store. Return ``False`` if ``delivery`` was already applied."""
    return _apply_edges_idempotently(store, edges, f"delivery:{delivery}", +1, caps)


@scratch_scope()
def withdraw_edges(
    store: TableStore, edges: DataFrame, withdrawal: str, caps: Caps = DEFAULT_CAPS
) -> bool:
    """Remove edges from the store. Return ``False`` if ``withdrawal`` was already applied."""
    return _apply_edges_idempotently(store, edges, f"withdrawal:{withdrawal}", -1, caps)


def compute_table_changes(
    store: TableStore, delta: DataFrame, caps: Caps = DEFAULT_CAPS
) -> dict[str, Change]:
    """Compute the table changes that apply the signed edge counts in ``delta`` to the store.

    Stored edges and pairs are looked up by index, so the cost scales with the delta. A delta that
    affects too many pairs to look up is instead aggregated with the stored pairs in one shuffle.
    """
    store.require_setting("caps", [caps.known, caps.candidate])
    edges = _edge_counts_before_and_after(store, delta)
    changed_edges = clip_counts(edges, caps.highest, "before", "edges").filter(
        "edges != before"
    )
    edge_deltas = changed_edges.selectExpr("src", "dst", "edges - before AS edges")
    if EDGES in store:
        incoming = store.read(
            EDGES_BY_TARGET, among=edge_deltas.selectExpr("src AS dst").distinct()
        )
        outgoing = store.read(
            EDGES, among=edge_deltas.selectExpr("dst AS src").distinct()
        )
        adjacent = (
            clip_counts(counts, caps.highest) for counts in (incoming, outgoing)
        )
        if edge_deltas.count() * _PAIRS_PER_EDGE > tile_rows(edge_deltas):
            affected_pairs = _merge_pair_counts(
                store, compute_route_deltas(edge_deltas, *adjacent)
            )
        else:
            affected_pairs = _lookup_pair_counts(
                store, materialize(compute_pair_count_deltas(edge_deltas, *adjacent))
            )
    else:
        affected_pairs = pair_counts(edge_deltas).selectExpr(
            "*", "0L AS old_edges", "0L AS old_walks"
        )
    updated = affected_pairs.fillna(0, ["old_edges", "old_walks"]).withColumns(
        {name: col(name) + col(f"old_{name}") for name in ("edges", "walks")}
    )
    # Sorting the pairs improves compression, both here and in downstream tables.
    pairs = materialize(updated.sortWithinPartitions(*PAIR_COLUMNS), compression="zstd")
    changes = _novelty_changes(pairs, caps)
    novel = changes.select(*PAIR_COLUMNS, col("new_weight").alias(WEIGHT))
    counts = edges.drop("before")
    totals = pairs.select(*PAIR_COLUMNS, "edges", "walks")
    return {
        EDGES: Upsert(counts, ["src", "dst"], col("edges") == 0, index_by=["src"]),
        EDGES_BY_TARGET: Upsert(
            counts, ["src", "dst"], col("edges") == 0, index_by=["dst"]
        ),
        PAIRS: Upsert(
            totals, PAIR_COLUMNS, expr("edges + walks = 0"), index_by=PAIR_COLUMNS
        ),
        NOVEL: Upsert(novel, PAIR_COLUMNS, isnull(WEIGHT)),
        CHANGES: Replace(changes),
    }


def _lookup_pair_counts(store: TableStore, pair_deltas: DataFrame) -> DataFrame:
    """Add the stored ``old_edges`` and ``old_walks`` to ``pair_deltas`` by index lookup."""
    stored = store.read(PAIRS, among=pair_deltas.select(*PAIR_COLUMNS)).toDF(
        *PAIR_COLUMNS, "old_edges", "old_walks"
    )
    return pair_deltas.join(stored, PAIR_COLUMNS, "left")


def _merge_pair_counts(store: TableStore, route_deltas: DataFrame) -> DataFrame:
    """Sum ``route_deltas`` per pair and attach the latest stored counts in a single shuffle."""
    stored = store.versions(PAIRS).selectExpr(
        "a_node AS src",
        "b_node AS dst",
        "edges AS old_edges",
        "walks AS old_walks",
        "_version",
    )
    delta_sums = [coalesce_zero(F.sum(name)).alias(name) for name in ("edges", "walks")]
    latest_counts = [
        max_by(name, "_version").alias(name) for name in ("old_edges", "old_walks")
    ]
    totals = (
        union_by_name(route_deltas, stored)
        .groupBy(*pair_of("src", "dst"))
        .agg(*delta_sums, *latest_counts)
    )
    return totals.filter("edges != 0 OR walks != 0")


def _apply_edges_idempotently(
    store: TableStore, edges: DataFrame, idempotency_key: str, sign: int, caps: Caps
) -> bool:
    if store.has_applied(idempotency_key):
        return False
    counts = count_edges(edges.dropna(subset=["src", "dst"]))
    delta = counts.withColumn("edges", col("edges") * sign)
    store.commit(compute_table_changes(store, delta, caps), idempotency_key)
    return True


def _edge_counts_before_and_after(store: TableStore, delta: DataFrame) -> DataFrame:
    stored = store.read(EDGES, like=delta, among=delta.select("src", "dst"))
    joined = delta.join(
        stored.withColumnRenamed("edges", "before"), ["src", "dst"], "left"
    )
    new_count = col("edges") + coalesce_zero("before")
    error_message = format_string(
        "more edges withdrawn than stored: '%s %s'", "src", "dst"
    )
    validated_count = when(new_count >= 0, new_count).otherwise(
        raise_error(error_message)
    )
    return materialize(
        joined.withColumns(
            {"edges": validated_count, "before": coalesce_zero("before")}
        )
    )


def _novelty_changes(pairs: DataFrame, caps: Caps) -> DataFrame:
    old_weight = when(caps.is_novel("old_edges", "old_walks"), col("old_walks"))
    new_weight = when(caps.is_novel(), col("walks"))
    change = (
        when(old_weight.isNull(), "added")
        .when(new_weight.isNull(), "removed")
        .otherwise("reweighted")
    )
    return pairs.filter(~old_weight.eqNullSafe(new_weight)).select(
        *PAIR_COLUMNS,
        change.alias("change"),
        old_weight.alias("old_weight"),
        new_weight.alias("new_weight"),
    )
