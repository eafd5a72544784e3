"""Compute neighbourhood overlap without collecting a hub's neighbours into a single row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from linkscout.functions.columns import (
    named,
    coalesce_zero,
    sortable_columns,
    union_by_name,
)
from linkscout.functions.lists import jaccard
from linkscout.functions.pairs import (
    PAIR_COLUMNS,
    other_endpoint,
    pair_of,
    has_endpoint,
)
from linkscout.operators.edges import (
    adjacency_of,
    explode_both_directions,
    node_ids,
    join_endpoint_attributes,
)
from linkscout.operators.skew import get_hub_degree_threshold, tiled_join
from linkscout.scratch import materialize

SIMILARITY_COL = "jaccard_sim"

# Neighbourhoods up to this size are cheaper to collect into an array than to join row by row.
MAX_NEIGHBOR_LIST_SIZE = 128


def find_common_neighbors(
    pairs_with_degrees: DataFrame,
    adjacency: DataFrame,
    passthrough_cols: Sequence[str] = (),
    prune_probes: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per pair and ``neighbor`` shared by both of its endpoints.

    ``pairs_with_degrees`` must include ``a_degree`` and ``b_degree``. Only the lower-degree
    endpoint is expanded, and its neighbours are looked up at the other, so the cost of a pair
    depends on the smaller degree. Extra adjacency columns are returned as ``near_*`` and ``far_*``.

    The ``passthrough_cols`` of the pairs are preserved. ``prune_probes`` may filter the expanded
    rows and shrink their ``near_*`` values before the shuffle that joins the other endpoint.
    """
    attribute_cols = [
        name for name in adjacency.columns if name not in ("node", "neighbor")
    ]

    def alias_adjacency(side: str) -> DataFrame:
        return adjacency.withColumnsRenamed(
            {"node": side, **{name: f"{side}_{name}" for name in attribute_cols}}
        )

    oriented = pairs_with_degrees.selectExpr(
        "a_degree <= b_degree AS from_a",
        "if(from_a, a_node, b_node) AS near",
        "if(from_a, b_node, a_node) AS far",
        *passthrough_cols,
    )
    probes = tiled_join(oriented, alias_adjacency("near"), ["near"])
    probes = prune_probes(probes) if prune_probes else probes
    return probes.join(alias_adjacency("far"), ["far", "neighbor"]).selectExpr(
        "if(from_a, near, far) AS a_node",
        "if(from_a, far, near) AS b_node",
        "neighbor",
        *passthrough_cols,
        *[f"{side}_{name}" for name in attribute_cols for side in ("near", "far")],
    )


def with_neighborhood_overlap(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add degrees, the ``shared`` neighbour count and Jaccard similarity to distinct ``pairs``.

    Two short neighbour lists are intersected directly. Other pairs use ``find_common_neighbors``.
    """
    neighbor_lists = _collect_bounded_neighbors(
        adjacency, min(MAX_NEIGHBOR_LIST_SIZE, get_hub_degree_threshold(adjacency))
    )
    joined = join_endpoint_attributes(pairs, neighbor_lists)
    has_both_lists = isnotnull("a_list") & isnotnull("b_list")
    shared_count = when(has_both_lists, size(array_intersect("a_list", "b_list"))).cast(
        "long"
    )
    pairs_with_degrees = materialize(
        joined.select(
            *pairs.columns, "a_degree", "b_degree", shared_count.alias("shared")
        )
    )

    unresolved_pairs = pairs_with_degrees.filter("shared IS NULL")
    counts = (
        find_common_neighbors(unresolved_pairs, adjacency)
        .groupBy(*PAIR_COLUMNS)
        .count()
    )
    resolved_pairs = unresolved_pairs.join(counts, PAIR_COLUMNS, "left").withColumn(
        "shared", coalesce_zero("count")
    )
    overlap = pairs_with_degrees.filter("shared IS NOT NULL").unionByName(
        resolved_pairs.drop("count")
    )
    return overlap.withColumn(SIMILARITY_COL, jaccard("shared", "a_degree", "b_degree"))


def get_entity_neighbors(links: DataFrame, entity: str) -> DataFrame:
    """Materialize the distinct neighbours (``node``) of ``entity`` in the pairs ``links``."""
    neighbors = links.filter(has_endpoint(entity)).select(
        other_endpoint(entity).alias("node")
    )
    return materialize(neighbors.distinct())


def get_adjacency_for_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the adjacency of the pairs ``links``, restricted to ``nodes``."""
    return (
        links.select(explode_both_directions(*PAIR_COLUMNS))
        .join(nodes, "node", "left_semi")
        .distinct()
    )


def compute_entity_overlap(links: DataFrame, entity: str) -> DataFrame:
    """Compute the overlap of ``entity`` with each of its neighbours in the graph ``links``."""
    neighbors = get_entity_neighbors(links, entity)
    return compute_ego_overlap(neighbors, get_adjacency_for_nodes(links, neighbors))


def compute_ego_overlap(neighbors: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute the overlap between an entity's ``neighbors`` and each neighbour's ``adjacency``.

    The neighbour set is built once and joined, regardless of its size.
    """
    flagged = adjacency.join(
        neighbors.selectExpr("node AS neighbor", "1 AS inside"), "neighbor", "left"
    )
    counts = flagged.groupBy("node").agg(
        count("*").alias("degree"), count("inside").alias("shared")
    )
    overlap = counts.withColumn("entity_degree", neighbors.agg(count("*")).scalar())
    return overlap.withColumn(
        SIMILARITY_COL, jaccard("shared", "degree", "entity_degree")
    )


def attach_pair_scores(
    df: DataFrame, source: str, target: str, scores: DataFrame
) -> DataFrame:
    """Join each row to the scores of its unordered pair; unscored rows are dropped."""
    a_node, b_node = pair_of(*node_ids(df, source, target))
    keyed_rows = df.filter(
        named(source).isNotNull() & named(target).isNotNull()
    ).withColumns({"_a_key": a_node, "_b_key": b_node})
    keyed_scores = scores.withColumnsRenamed({"a_node": "_a_key", "b_node": "_b_key"})
    return keyed_rows.join(keyed_scores, ["_a_key", "_b_key"]).drop("_a_key", "_b_key")


def sort_by_similarity(scored: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Sort by descending similarity and then by ``tiebreak_cols``.

    The remaining columns break further ties, so the rows of a skewed pair can span partitions.
    """
    remaining_cols = [
        name
        for name in sortable_columns(scored)
        if name not in (SIMILARITY_COL, *tiebreak_cols)
    ]
    return scored.orderBy(
        desc(SIMILARITY_COL), *map(named, [*tiebreak_cols, *remaining_cols])
    )


def rank_by_jaccard(
    df: DataFrame, source: str, target: str, entity: str | int | None = None
) -> DataFrame:
    """Score rows by the Jaccard similarity of their endpoints' neighbourhoods, highest first.

    Neighbourhoods are derived from ``df`` itself. If ``entity`` is given, only rows incident to it
    are returned; otherwise, every row with two non-null endpoints is.
    """
    links = (
        df.select(*node_ids(df, source, target)).dropna().select(*pair_of("src", "dst"))
    )
    if entity is None:
        adjacency = adjacency_of(links, *PAIR_COLUMNS, loops=True)
        pairs = adjacency.filter("node <= neighbor").toDF(*PAIR_COLUMNS)
        scores = with_neighborhood_overlap(pairs, adjacency).select(
            *PAIR_COLUMNS, SIMILARITY_COL
        )
    else:
        overlap = compute_entity_overlap(links, str(entity))
        scores = overlap.select(*pair_of("node", lit(str(entity))), SIMILARITY_COL)
    scored = attach_pair_scores(df, source, target, materialize(scores))
    return sort_by_similarity(scored, source, target)


def _collect_bounded_neighbors(adjacency: DataFrame, max_degree: int) -> DataFrame:
    """Return each node's degree and neighbour list; the list is null above ``max_degree``."""
    degree = count("*").alias("degree")
    hubs = materialize(
        adjacency.groupBy("node").agg(degree).filter(col("degree") > max_degree)
    )
    non_hub_adjacency = adjacency.join(hubs, "node", "left_anti")
    # Grouping by a struct key forces a separate shuffle, so Spark can still split a skewed join.
    by_node = non_hub_adjacency.groupBy(struct("node").alias("key"))
    neighbor_lists = by_node.agg(degree, collect_list("neighbor").alias("list"))
    return materialize(
        union_by_name(neighbor_lists.select("key.node", "degree", "list"), hubs)
    )
