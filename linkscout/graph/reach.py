"""Directed reachability: shortest distances, widest paths and reachable node counts."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    element_at,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    struct,
    when,
    xxhash64,
)

from linkscout.graph.propagation import ITERATIONS_PER_PLAN, iterate, placed, with_loops
from linkscout.operators.edges import distinct_nodes
from linkscout.scratch import materialize

# 2 ** 12 registers give a relative standard error of 1.6 percent.
SKETCH_BITS = 12


def compute_bfs_distances(edge_counts: DataFrame, entity: str) -> DataFrame:
    """Find every other ``node`` reachable from ``entity`` using unbounded breadth-first search.

    ``circle`` is the hop distance, and ``via`` is the smallest predecessor in the previous level.
    """
    edges = _non_loop_edges(edge_counts).drop("edges").filter(col("neighbor") != entity)
    frontier = visited = materialize(
        edges.filter(col("node") == entity).selectExpr(
            "neighbor AS node", "1 AS circle", "node AS via"
        )
    )
    with placed(edges) as graph:
        for distance in count(1):
            if frontier.isEmpty():
                break
            messages = graph.send(frontier.selectExpr("node", "circle", "node AS via"))
            candidates = messages.groupBy("node").agg(
                (F.min("circle") + 1).alias("circle"), F.min("via").alias("via")
            )
            frontier = materialize(candidates.join(visited, "node", "left_anti"))
            visited = visited.union(frontier)
            if distance % ITERATIONS_PER_PLAN == 0:
                visited = materialize(visited)
    return visited


def find_widest_paths(
    edge_counts: DataFrame, entity: str, max_hops: int = 6
) -> DataFrame:
    """Find the path from ``entity`` to each ``node`` that maximizes the minimum edge count.

    ``strength`` is that bottleneck count, and ``hops`` is the length of the shortest such path.
    """
    edges = _non_loop_edges(edge_counts).filter(col("neighbor") != entity)
    self_loops = distinct_nodes(edge_counts).selectExpr(
        "node", "node AS neighbor", "bigint(NULL) AS edges"
    )
    direct_paths = edges.filter(col("node") == entity).selectExpr(
        "neighbor AS node", "edges AS strength", "1 AS hops", "1 AS allowed"
    )
    # A path wider than all shorter ones uses every allowed hop; ties keep the existing path.
    hops = expr("if(edges IS NULL, hops, allowed + 1)")
    candidate = struct((-least("strength", "edges")).alias("loss"), hops.alias("hops"))
    with placed(edges.union(self_loops)) as graph:

        def extend_paths(paths: DataFrame) -> DataFrame:
            best_paths = (
                graph.send(paths)
                .groupBy("node", "allowed")
                .agg(F.min(candidate).alias("best"))
            )
            return best_paths.selectExpr(
                "node", "-best.loss AS strength", "best.hops", "allowed + 1 AS allowed"
            )

        return iterate(direct_paths, extend_paths, max_hops - 1).drop("allowed")


def estimate_reach_counts(edge_counts: DataFrame, max_steps: int = 4) -> DataFrame:
    """Estimate how many nodes each ``node`` reaches ``within_<n>`` steps, including itself.

    A node's reachable set is a HyperLogLog sketch of the node itself, merged with the previous
    sketches of its out-neighbors. These already cover its own previous sketch, so its self-loop
    only needs to carry its seed sketch and its cardinality estimates so far.
    """
    nodes = distinct_nodes(edge_counts)
    reversed_edges = _non_loop_edges(edge_counts).selectExpr(
        "neighbor AS node", "node AS neighbor"
    )
    cardinality = hll_sketch_estimate("sketch")
    is_self_loop = col("node") == col("sender")
    with placed(with_loops(reversed_edges, nodes)) as graph:

        def gather_messages(node_values: DataFrame) -> GroupedData:
            return graph.send(node_values.withColumn("sender", col("node"))).groupBy(
                "node"
            )

        def expand_reach(reach: DataFrame) -> DataFrame:
            incoming_sketch = when(is_self_loop, col("seed")).otherwise(col("sketch"))
            state_aggs = [
                F.max(when(is_self_loop, col(name))).alias(name)
                for name in ("seed", "sizes")
            ]
            merged = gather_messages(reach).agg(
                hll_union_agg(incoming_sketch).alias("sketch"), *state_aggs
            )
            next_size = greatest(element_at("sizes", -1), cardinality)
            return merged.withColumn("sizes", array_append("sizes", next_size))

        sender_hash = xxhash64("sender")
        initial_sketches = gather_messages(nodes).agg(
            hll_sketch_agg(sender_hash, SKETCH_BITS).alias("sketch"),
            hll_sketch_agg(when(is_self_loop, sender_hash), SKETCH_BITS).alias("seed"),
        )
        reach = initial_sketches.withColumn("sizes", array(cardinality))
        for step in range(1, max_steps):
            reach = expand_reach(
                reach if step % ITERATIONS_PER_PLAN else materialize(reach)
            )
        count_cols = [
            col("sizes")[n].alias(f"within_{n + 1}") for n in range(max(max_steps, 1))
        ]
        return materialize(reach.select("node", *count_cols))


def _non_loop_edges(edge_counts: DataFrame) -> DataFrame:
    return edge_counts.filter("src != dst").selectExpr(
        "src AS node", "dst AS neighbor", "edges"
    )
