"""Find connected components of similar items from hash buckets without enumerating all pairs.

Each bucket with multiple members is assigned a pivot, and buckets with the same pivot form a
candidate cluster. Members are first compared with their pivot, which resolves a group of
near-duplicates in linear time. Only unmatched members, those still outside their pivot's component,
are then compared with the rest of the cluster. Comparing every pair in every bucket would not merge
any of the resulting components.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, posexplode, struct, when

from linkscout.llm.corpus import null_safe_join, staged
from linkscout.operators.skew import repartition_for_fanout

TILE = ["pivot", "tile_row", "tile_column"]

# Approximate number of items per tile side. A long text counts as one item per ``_ITEM_BYTES``.
TILE_SIDE_SETTING = "spark.linkscout.tileSide"
TILE_SIDE = 128
_ITEM_BYTES = 8192

_LAST_TURN = 2**63 - 1
_IS_STRAY = f"turn < {_LAST_TURN}"

Step = Callable[[DataFrame], DataFrame]
Link = Callable[[DataFrame, DataFrame], DataFrame]


def find_linked_groups(
    bucket_entries: DataFrame,
    load_nodes: Step,
    link: Link,
    find_isolated: Step | None = None,
) -> DataFrame:
    """Map each ``node`` to the smallest node in its group (``root``), omitting the roots themselves.

    Args:
        bucket_entries: rows of an integer ``node`` ID and one of its ``bucket`` values. Read twice.
        load_nodes: adds ``text`` and any other columns that ``link`` needs to the given nodes.
        link: takes the left and right members of the tiles, and compares pairs in the same ``TILE``
            that have different roots and a smaller ``turn`` on the left. Returns the two ``root``
            values of each similar pair, or of enough pairs to connect the same groups.
        find_isolated: takes the members of clusters with more unmatched members than fit in a tile,
            and returns each (``pivot``, ``node``) that provably has no edge within its cluster.
            These nodes are excluded from the tiled comparison.
    """
    clusters = staged(_assign_bucket_pivots(bucket_entries))
    members = staged(
        clusters.join(load_nodes(clusters.select("node").distinct()), "node")
    )
    singletons = members.selectExpr(
        "*", "node AS root", "bigint(node != pivot) AS turn"
    )
    roots = connected_components(
        _links_in_tiles(singletons, "node = pivot", "node != pivot", link)
    )

    members_with_roots = (
        members.filter("node != pivot")
        .join(roots, "node", "left")
        .join(roots.toDF("pivot", "pivot_root"), "pivot", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    is_unmatched = col("root") != coalesce("pivot_root", "pivot")
    comparison_order = when(is_unmatched, col("node")).otherwise(_LAST_TURN)
    remaining = staged(
        members_with_roots.withColumn("turn", comparison_order).drop("pivot_root")
    )
    skewed_pivots = (
        remaining.filter(_IS_STRAY)
        .groupBy("pivot")
        .count()
        .filter(f"count > {_tile_side(remaining)}")
    )
    if find_isolated and skewed_pivots.count():
        isolated = staged(
            find_isolated(
                staged(
                    null_safe_join(remaining, skewed_pivots, "pivot", how="left_semi")
                )
            )
        )
        remaining = remaining.join(isolated, ["pivot", "node"], "left_anti")
    return connected_components(
        _links_in_tiles(remaining, _IS_STRAY, "true", link).union(roots)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``links`` to the smallest node in its component (``root``).

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Neither step builds adjacency lists.
    """
    directed_edges = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = staged(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(links):
        large_star = null_safe_join(
            links, _min_root_per_node(links).toDF("root", "lowest"), "root"
        )
        large_star = large_star.selectExpr("node", "nvl(lowest, root) AS root")
        small_star = null_safe_join(
            large_star, _min_root_per_node(large_star), "node"
        ).selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        links = staged(small_star.distinct())
    return links


def with_group_minimum(nodes: DataFrame, roots: DataFrame, value: str) -> DataFrame:
    """Return the ``nodes`` that belong to a group, adding the group's ``minimum`` of ``value``."""
    memberships = roots.union(roots.selectExpr("root AS node", "root").distinct())
    grouped_nodes = staged(nodes.join(memberships, "node"))
    group_minima = grouped_nodes.groupBy("root").agg(F.min(value).alias("minimum"))
    return null_safe_join(grouped_nodes, group_minima, "root").drop("root")


def _tile_side(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TILE_SIDE_SETTING, str(TILE_SIDE)))


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    is_invalid_leaf = expr("max(is_leaf) = 1 AND count(*) > 1 AS tangled")
    return endpoints.groupBy("end").agg(is_invalid_leaf).filter("tangled").count() == 0


def _assign_bucket_pivots(bucket_entries: DataFrame) -> DataFrame:
    """Return distinct (``pivot``, ``node``) rows for buckets with multiple members.

    A bucket's pivot is the member whose shared buckets have the largest total size.
    """
    shared_buckets = staged(
        bucket_entries.groupBy("bucket").count().filter("count > 1")
    )
    members = staged(bucket_entries.join(shared_buckets, "bucket"))
    connectivity = members.groupBy("node").agg(F.sum("count").alias("company"))
    most_connected = F.max(struct("company", "node"))["node"].alias("pivot")
    pivots = members.join(connectivity, "node").groupBy("bucket").agg(most_connected)
    return null_safe_join(members, pivots, "bucket").select("pivot", "node").distinct()


def _links_in_tiles(
    members: DataFrame, is_left: str, is_right: str, link: Link
) -> DataFrame:
    """Compare all left and right members of each candidate cluster, in tiles of bounded size."""
    tile_side = _tile_side(members)
    weight_sql = f"greatest(octet_length(text) / {_ITEM_BYTES}, 1)"
    grids = members.groupBy("pivot").agg(
        expr(f"ceil(sum(if({is_left}, {weight_sql}, 0)) / {tile_side}) AS tile_rows"),
        expr(
            f"ceil(sum(if({is_right}, {weight_sql}, 0)) / {tile_side}) AS tile_columns"
        ),
        expr("min(root) != max(root) AS divided"),
    )
    members_with_grid = members.join(staged(grids.filter("divided")), "pivot")

    def replicate_to_tiles(
        predicate: str, hash_axis: str, replication_axis: str
    ) -> DataFrame:
        replicated = members_with_grid.filter(predicate).selectExpr(
            *members.columns,
            f"pmod(xxhash64(node), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replication_axis}s - 1)) AS {replication_axis}",
        )
        # Re-alias the columns to avoid ambiguous references in the self-join.
        return repartition_for_fanout(replicated.toDF(*replicated.columns), *TILE)

    return link(
        replicate_to_tiles(is_left, "tile_row", "tile_column"),
        replicate_to_tiles(is_right, "tile_column", "tile_row"),
    )
