"""Two-step walks: an edge from u to x followed by an edge from x to v.

Walks far outnumber edges because duplicate edges multiply. They are therefore never enumerated:
every operator here joins edge counts and multiplies them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit, substr

from linkscout.functions.columns import coalesce_zero, union_by_name
from linkscout.functions.pairs import PAIR_COLUMNS, pair_of
from linkscout.operators.edges import (
    explode_by_endpoint,
    compute_degrees,
    directed_steps,
    distinct_nodes,
    join_endpoint_attributes,
)
from linkscout.operators.similarity import find_common_neighbors
from linkscout.operators.skew import Tiling
from linkscout.scratch import materialize


def plan_step_tiling(
    first_hop: DataFrame, second_hop: DataFrame, by: Sequence[str] = ()
) -> Tiling:
    """Plan how ``join_steps`` partitions the paths through each ``middle`` node."""
    incoming = first_hop.selectExpr("dst AS middle", *by)
    outgoing = second_hop.selectExpr("src AS middle", *by)
    return Tiling.gauge(incoming, outgoing, ["middle", *by])


def join_steps(
    first_hop: DataFrame,
    second_hop: DataFrame,
    by: Sequence[str] = (),
    tiling: Tiling | None = None,
) -> DataFrame:
    """Join edges on ``first_hop.dst == second_hop.src`` and the ``by`` columns.

    The result has ``src``, ``middle``, ``dst`` and the ``by`` columns. All other columns are
    prefixed with ``first_`` or ``second_``. Pass a precomputed ``tiling`` to avoid estimating key
    sizes again.
    """

    def rename_step_columns(steps: DataFrame, prefix: str, join_col: str) -> DataFrame:
        extra_cols = [name for name in steps.columns if name not in (*by, "src", "dst")]
        return steps.withColumnsRenamed(
            {join_col: "middle", **{name: prefix + name for name in extra_cols}}
        )

    tiling = tiling or plan_step_tiling(first_hop, second_hop, by)
    return tiling.join(
        rename_step_columns(first_hop, "first_", "dst"),
        rename_step_columns(second_hop, "second_", "src"),
    )


def clip_counts(edge_counts: DataFrame, cap: int | None, *columns: str) -> DataFrame:
    """Clip the given columns (``edges`` by default) to at most ``cap``.

    Any total that includes a clipped count still reaches the cap, so capped results are unchanged,
    and the product of two very large edge counts cannot overflow.
    """
    if cap is None:
        return edge_counts
    clipped = {name: least(name, lit(cap)) for name in columns or ["edges"]}
    return edge_counts.withColumns(clipped)


def two_step_paths(
    edge_counts: DataFrame,
    second_hop: DataFrame | None = None,
    by: Sequence[str] = (),
    tiling: Tiling | None = None,
) -> DataFrame:
    """Return one row per path (``src``, ``middle``, ``dst``) with its number of ``walks``.

    The second step uses the edge counts in ``second_hop``, which defaults to ``edge_counts``.
    """
    joined = join_steps(
        edge_counts, edge_counts if second_hop is None else second_hop, by, tiling
    )
    return joined.selectExpr(
        *by, "src", "middle", "dst", "first_edges * second_edges AS walks"
    )


def sum_by_pair(
    directed: DataFrame, *count_cols: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``count_cols`` over both directions of each pair, replacing null totals with 0."""
    totals = [coalesce_zero(F.sum(name)).alias(name) for name in count_cols]
    return directed.groupBy(*by, *pair_of("src", "dst")).agg(*totals)


def pair_counts(
    edge_counts: DataFrame, by: Sequence[str] = (), tiling: Tiling | None = None
) -> DataFrame:
    """Return the uncapped ``edges`` and ``walks`` counts of every pair that has either.

    Both are aggregated in one shuffle, so separating known pairs from novel ones needs no join.
    """
    combined = union_by_name(
        two_step_paths(edge_counts, by=by, tiling=tiling), edge_counts
    )
    return sum_by_pair(combined, "edges", "walks", by=by)


def compute_pair_count_deltas(
    delta: DataFrame, upstream: DataFrame, downstream: DataFrame
) -> DataFrame:
    """Compute the change in ``pair_counts`` from applying the signed edge counts in ``delta``."""
    return sum_by_pair(
        compute_route_deltas(delta, upstream, downstream), "edges", "walks"
    )


def compute_route_deltas(
    delta: DataFrame, upstream: DataFrame, downstream: DataFrame
) -> DataFrame:
    """Return unaggregated, signed changes to ``edges`` and ``walks`` from ``src`` to ``dst``.

    An affected walk is either a changed edge followed by any edge, or an existing edge followed by
    a changed one. The only existing edge counts needed are therefore ``upstream`` (ending at the
    source of an edge in ``delta``) and ``downstream`` (starting at the destination of one).
    """

    def tag_steps(steps: DataFrame, kind: str, is_first: bool) -> DataFrame:
        return steps.select("src", "dst", "edges", lit(kind), lit(is_first))

    tagged_steps = materialize(
        tag_steps(delta, "starts changed", True)
        .union(tag_steps(downstream.unionByName(delta), "starts changed", False))
        .union(tag_steps(upstream, "starts old", True))
        .union(tag_steps(delta, "starts old", False))
        .toDF("src", "dst", "edges", "kind", "is_first")
    )
    paths = two_step_paths(
        tagged_steps.filter("is_first"),
        tagged_steps.filter("NOT is_first"),
        by=["kind"],
    )
    return union_by_name(paths, delta)


@dataclass(frozen=True)
class TwoHopSubgraph:
    """The ``first`` and ``second`` steps of all walks that start or end at a set of entities.

    The rest of the graph is filtered out at the scan, and never enters the join.
    """

    first: DataFrame
    second: DataFrame
    tiling: Tiling

    @classmethod
    def of(cls, entities: DataFrame, edge_counts: DataFrame) -> TwoHopSubgraph:
        """Build the two-hop subgraph around each ``entity`` in ``entities``."""
        steps = directed_steps(edge_counts)
        join_keys = ["middle", "forward"]
        first = steps.selectExpr(
            "node AS entity", "neighbor AS middle", "forward", "edges"
        )
        first = materialize(first.join(entities, "entity", "left_semi"))
        second = steps.selectExpr(
            "node AS middle", "neighbor AS other", "forward", "edges onward"
        )
        second = materialize(
            second.join(first.select(*join_keys).distinct(), join_keys, "left_semi")
        )
        return cls(first, second, Tiling.gauge(first, second, join_keys))

    def counts(self) -> DataFrame:
        """Count ``edges`` and ``walks`` for each (``entity``, ``other``) pair that has either."""
        walks = self.tiling.join(self.first, self.second).selectExpr(
            "entity", "other", "forward", "0L AS edges", "edges * onward AS walks"
        )
        direct_edges = self.first.selectExpr(
            "entity", "middle", "forward", "edges", "0L"
        )
        # Self-loops and closed walks appear in both directions, so count only the forward one.
        deduplicated = walks.union(direct_edges).filter("forward OR entity != other")
        return deduplicated.groupBy("entity", "other").agg(
            F.sum("edges").alias("edges"), F.sum("walks").alias("walks")
        )

    def edge_counts(self) -> DataFrame:
        """Return the subgraph as deduplicated, directed edge counts."""
        steps = self.first.selectExpr(
            "entity AS near", "middle AS far", "forward", "edges"
        ).union(self.second.select("middle", "other", "forward", "onward"))
        endpoints = ["if(forward, near, far) AS src", "if(forward, far, near) AS dst"]
        return materialize(steps.selectExpr(*endpoints, "edges").distinct())


def get_incident_steps(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``directed_steps`` that start at an endpoint of any of the ``pairs``."""
    endpoints = distinct_nodes(pairs.select(*PAIR_COLUMNS).toDF("src", "dst"))
    return directed_steps(edges).join(endpoints, "node", "left_semi")


def find_paths_between(
    pairs: DataFrame,
    steps: DataFrame,
    passthrough_cols: Sequence[str] = (),
    reduce_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per two-step path connecting one of the distinct ``pairs``, in any direction.

    ``steps`` holds their distinct ``get_incident_steps`` rows. Its extra columns appear once per
    step of a path, prefixed ``near_`` and ``far_`` in no particular order. The middle nodes from u
    to v are the intersection of u's successors and v's predecessors, so a hub's walks to the rest
    of the graph are never expanded. ``passthrough_cols`` and ``reduce_fn`` are forwarded to
    ``find_common_neighbors``.
    """
    # Prefix node ids with the direction to keep out-neighbours and in-neighbours separate.
    directed_node = expr("if(forward, '>', '<') || node")
    adjacency = materialize(steps.withColumn("node", directed_node).drop("forward"))
    directed = explode_by_endpoint(pairs.select(*PAIR_COLUMNS, *passthrough_cols))
    query_pairs = directed.selectExpr(
        "'>' || node AS a_node", "'<' || neighbor AS b_node", *passthrough_cols
    )
    with_degrees = materialize(
        join_endpoint_attributes(query_pairs, compute_degrees(adjacency))
    )
    paths = find_common_neighbors(with_degrees, adjacency, passthrough_cols, reduce_fn)
    endpoints = [substr(name, lit(2)) for name in PAIR_COLUMNS]
    return paths.select(*pair_of(*endpoints), *paths.drop(*PAIR_COLUMNS).columns)


def count_walks_from_steps(pairs: DataFrame, steps: DataFrame) -> DataFrame:
    """Count ``walks`` per pair from the edge counts in ``steps``, omitting pairs with none."""
    paths = find_paths_between(pairs, steps)
    return paths.groupBy(*PAIR_COLUMNS).agg(
        expr("sum(near_edges * far_edges) AS walks")
    )


def count_walks_between(pairs: DataFrame, edge_counts: DataFrame) -> DataFrame:
    """Count the uncapped ``walks`` for the given ``pairs``, omitting pairs with none."""
    return count_walks_from_steps(pairs, get_incident_steps(pairs, edge_counts))
