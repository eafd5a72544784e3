"""Link discovery in undirected graphs, where a candidate is a neighbour of a neighbour.

All neighbours of a hub are candidates for each other. ``compute_link_scores`` must generate all of
those pairs; the other operators return a small subset and prune the rest while staying exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, ln, row_number

from linkscout.functions.columns import coalesce_zero, union_by_name
from linkscout.functions.lists import jaccard
from linkscout.functions.pairs import PAIR_COLUMNS, pair_of
from linkscout.operators.edges import (
    explode_by_endpoint,
    compute_degrees,
    explode_both_directions,
)
from linkscout.operators.hubs import shortlist_hub_candidates
from linkscout.operators.ordering import top_k_per_group
from linkscout.operators.ranking import LINKS_PER_ENTITY
from linkscout.operators.similarity import SIMILARITY_COL, find_common_neighbors
from linkscout.operators.skew import get_hub_degree_threshold, tiled_join
from linkscout.scratch import materialize

_PAIR_DEGREE_COLS = [*PAIR_COLUMNS, "a_degree", "b_degree"]


def with_link_degrees(
    adjacency: DataFrame, node_attributes: DataFrame | None = None
) -> DataFrame:
    """Add the node's ``degree`` and its neighbour's degree (``popularity``) to each link.

    ``node_attributes`` holds extra columns to left join on ``node``.
    """
    degrees = compute_degrees(adjacency)
    links = (
        adjacency
        if node_attributes is None
        else adjacency.join(node_attributes, "node", "left")
    )
    with_degrees = links.join(degrees.toDF("neighbor", "popularity"), "neighbor").join(
        degrees, "node"
    )
    return materialize(with_degrees)


def build_wedges(links: DataFrame) -> DataFrame:
    """Return one row per pair ``a_node < b_node`` and common ``neighbor``.

    ``links`` comes from ``with_link_degrees``. Per-link columns are prefixed ``a_`` and ``b_``.
    """
    link_cols = [
        name for name in links.columns if name not in ("neighbor", "popularity")
    ]
    a_side, b_side = (
        links.withColumnsRenamed({n: f"{prefix}_{n}" for n in link_cols})
        for prefix in "ab"
    )
    return tiled_join(a_side, b_side.drop("popularity"), ["neighbor"]).filter(
        "a_node < b_node"
    )


def filter_unlinked(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Filter ``pairs`` of distinct nodes to those that are not already linked."""
    linked = (
        adjacency.filter("node < neighbor")
        .select("node", "neighbor")
        .toDF(*PAIR_COLUMNS)
    )
    return pairs.join(linked, PAIR_COLUMNS, "left_anti")


def compute_link_scores(adjacency: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute standard link prediction scores for every unlinked pair with a common neighbour.

    ``extra_aggs`` are additional aggregates over the pair's rows from ``build_wedges``.
    """
    scores = (
        build_wedges(with_link_degrees(adjacency))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.max("a_degree").alias("a_degree"),
            F.max("b_degree").alias("b_degree"),
            F.count("*").alias("shared"),
            F.sum(1 / ln("popularity")).alias("adamic_adar"),
            F.sum(1 / col("popularity")).alias("resource_allocation"),
            *extra_aggs,
        )
    )
    return filter_unlinked(scores, adjacency).withColumns(
        {
            "jaccard": jaccard("shared", "a_degree", "b_degree"),
            "degree_product": col("a_degree") * col("b_degree"),
        }
    )


def suggest_neighbors(adjacency: DataFrame, k: int = LINKS_PER_ENTITY) -> DataFrame:
    """Return the top ``k`` unlinked nodes (``other``) per ``node``, by ``shared`` neighbours."""
    non_hub_links, hub_links = _split_hub_links(with_link_degrees(adjacency))
    shared_counts = (
        build_wedges(non_hub_links)
        .groupBy(*_PAIR_DEGREE_COLS)
        .agg(F.count("*").alias("shared"))
    )
    unlinked = filter_unlinked(shared_counts, adjacency)
    if hub_links.isEmpty():
        candidates = explode_by_endpoint(
            unlinked.select(*PAIR_COLUMNS, "shared"), far="other"
        )
    else:
        hub_weights = hub_links.selectExpr(
            "node", "neighbor hub", "array(1L) outward", "array(1L) inward"
        )
        hub_candidates = shortlist_hub_candidates(
            hub_weights, adjacency.withColumnRenamed("neighbor", "other"), k
        )
        totals = explode_by_endpoint(
            _add_shared_hub_counts(unlinked, hub_links), far="other"
        )
        combined = union_by_name(
            totals, hub_candidates.withColumnRenamed("weight", "shared")
        )
        candidates = combined.groupBy("node", "other").agg(
            F.max("shared").alias("shared")
        )
    return top_k_per_group(candidates, ["node"], [desc("shared"), "other"], k)


def find_similar_nodes(
    adjacency: DataFrame,
    threshold: float,
    min_shared: int = 1,
    query_nodes: DataFrame | None = None,
) -> DataFrame:
    """Return all pairs, linked or not, that meet the Jaccard ``threshold`` and ``min_shared``.

    If ``query_nodes`` is given, it must be distinct and pairs must have an endpoint in it.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    if query_nodes is None:
        links = with_link_degrees(adjacency).selectExpr("*", "true AS wanted")
    else:
        links = with_link_degrees(
            adjacency, query_nodes.selectExpr("node", "true AS wanted")
        )
    non_hub_links, hub_links = _split_hub_links(links)

    wedges = _join_on_neighbor(non_hub_links.filter("wanted"), non_hub_links)
    non_hub_pairs = _to_pairs_with_degrees(
        wedges.filter("x_node < y_node OR y_wanted IS NULL"), shared=1
    )
    if hub_links.isEmpty():
        pairs = _sum_shared_counts(non_hub_pairs)
    else:
        hub_candidates = _to_pairs_with_degrees(
            _prefix_filter_hub_pairs(hub_links, ratio, min_shared), shared=0
        )
        pairs = _add_shared_hub_counts(
            _sum_shared_counts(non_hub_pairs.union(hub_candidates)), hub_links
        )
    similar = pairs.filter(
        _meets_threshold("shared", ratio, "a_degree + b_degree - shared", min_shared)
    )
    return similar.withColumn(SIMILARITY_COL, jaccard("shared", "a_degree", "b_degree"))


def grow_links(
    adjacency: DataFrame,
    iterations: int = 5,
    threshold: float = 0.5,
    min_shared: int = 3,
) -> DataFrame:
    """Iteratively add the unlinked pairs from ``find_similar_nodes`` to the graph.

    Returns every added pair, with its ``iteration`` and its ``shared`` count at that point.
    A pair is re-evaluated only if an endpoint gained a link in the previous iteration.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    additions, changed_nodes = [], None
    for iteration in range(1, iterations + 1):
        accepted = filter_unlinked(
            find_similar_nodes(adjacency, threshold, min_shared, changed_nodes),
            adjacency,
        )
        added = materialize(accepted.select(*PAIR_COLUMNS, "shared"))
        additions.append(added.withColumn("iteration", lit(iteration)))
        if added.isEmpty():
            break
        new_links = added.select(explode_both_directions(*PAIR_COLUMNS))
        adjacency = adjacency.unionByName(new_links)
        changed_nodes = materialize(new_links.select("node").distinct())
    return union_by_name(*additions)


def _split_hub_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (non-hub links, hub links), where a hub's wedges exceed the per-task row limit."""
    is_hub_link = col("popularity") > get_hub_degree_threshold(links)
    return links.filter(~is_hub_link), links.filter(is_hub_link)


def _add_shared_hub_counts(pairs: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Add each pair's number of common hubs to its ``shared`` count of non-hub neighbours."""
    pairs = materialize(pairs)
    hub_counts = (
        find_common_neighbors(pairs, hub_links.select("node", "neighbor"))
        .groupBy(*PAIR_COLUMNS)
        .count()
    )
    shared = (col("shared") + coalesce_zero("count")).alias("shared")
    return pairs.join(hub_counts, PAIR_COLUMNS, "left").select(
        *_PAIR_DEGREE_COLS, shared
    )


def _join_on_neighbor(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join links of distinct nodes on ``neighbor``, prefixing their columns ``x_`` and ``y_``."""
    x_side, y_side = (
        links.selectExpr(
            "neighbor", *[f"{n} AS {prefix}_{n}" for n in ("node", "degree", "wanted")]
        )
        for prefix, links in (("x", left), ("y", right))
    )
    return tiled_join(x_side, y_side, ["neighbor"]).filter("x_node != y_node")


def _prefix_filter_hub_pairs(
    hub_links: DataFrame, ratio: Fraction, min_shared: int
) -> DataFrame:
    """Return at least one wedge for each ``wanted`` pair that could be similar via hubs alone.

    This is prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008): such a pair matches on its lowest-degree common hub, and only if both nodes
    have enough hubs of at least that degree.
    """
    by_hub_degree = Window.partitionBy("node").orderBy(desc("popularity"), "neighbor")
    ranked_links = materialize(
        hub_links.withColumn("hubs", row_number().over(by_hub_degree).cast("long"))
    )
    index_prefix, probe_prefix = (
        ranked_links.filter(_meets_threshold("hubs", min_ratio, "degree", min_shared))
        for min_ratio in (2 * ratio / (1 + ratio), ratio)
    )
    return _join_on_neighbor(index_prefix, probe_prefix).filter(
        "x_degree <= y_degree AND (x_wanted OR y_wanted)"
    )


def _to_pairs_with_degrees(wedges: DataFrame, shared: int) -> DataFrame:
    return wedges.select(
        *pair_of("x_node", "y_node"),
        expr("if(x_node < y_node, x_degree, y_degree) AS a_degree"),
        expr("if(x_node < y_node, y_degree, x_degree) AS b_degree"),
        lit(shared).alias("shared"),
    )


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_DEGREE_COLS).agg(F.sum("shared").alias("shared"))


def _meets_threshold(
    count_col: str, min_ratio: Fraction, total_expr: str, min_count: int
) -> Column:
    """Check ``count >= max(min_ratio * total, min_count)`` in integers to avoid rounding errors."""
    count = col(count_col)
    return (count * min_ratio.denominator >= expr(total_expr) * min_ratio.numerator) & (
        count >= min_count
    )
