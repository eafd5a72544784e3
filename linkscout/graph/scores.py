"""Walk-based scores for node centrality and proximity to a given entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from linkscout.graph.propagation import iterate, placed
from linkscout.operators.edges import explode_both_directions, distinct_nodes
from linkscout.scratch import materialize

DAMPING = 0.85

# A virtual node that holds the total score of dangling nodes (those without outgoing edges).
_DANGLING_POOL_NODE = "\0 pool of dead ends"


def pagerank(
    edge_counts: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node``.

    Any score sent to a dangling node also goes to a virtual pool node, which redistributes it
    uniformly to all nodes. This keeps each iteration to one join and one aggregation, with no
    total to collect to the driver in between.
    """
    transitions = _compute_transition_probabilities(
        edge_counts.selectExpr("src AS node", "dst AS neighbor", "edges")
    )
    nodes = distinct_nodes(edge_counts)
    dangling_nodes = materialize(
        nodes.join(transitions.select("node").distinct(), "node", "left_anti")
    )
    uniform_share = lit(1 / max(nodes.count(), 1))

    pool_node = lit(_DANGLING_POOL_NODE)
    dangling_share = count("*") * uniform_share
    transitions_to_dangling = transitions.join(
        dangling_nodes.toDF("neighbor"), "neighbor", "left_semi"
    )
    all_transitions = materialize(
        transitions.union(nodes.select(pool_node, "node", uniform_share))
        .union(transitions_to_dangling.groupBy("node").agg(pool_node, F.sum("share")))
        .union(dangling_nodes.agg(pool_node, pool_node, dangling_share))
    )
    initial_scores = materialize(
        nodes.withColumn("score", uniform_share).union(
            dangling_nodes.agg(pool_node, dangling_share)
        )
    )
    return _run_power_iteration(
        all_transitions, initial_scores, iterations, damping
    ).filter(col("node") != _DANGLING_POOL_NODE)


def random_walk_with_restart(
    edge_counts: DataFrame,
    entities: Sequence[str],
    iterations: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Score the nodes not adjacent to each ``entity`` by a random walk that restarts at it.

    The walk ignores edge direction and self-loops, and weights transitions by edge count.
    """
    undirected_edges = edge_counts.filter("src != dst").select(
        explode_both_directions("src", "dst"), "edges"
    )
    transitions = _compute_transition_probabilities(
        undirected_edges.groupBy("node", "neighbor").agg(F.sum("edges").alias("edges"))
    )
    entity_edges = transitions.filter(col("node").isin(*entities)).select(
        "node", "neighbor"
    )
    initial_scores = materialize(
        entity_edges.selectExpr("node", "node AS entity", "1D AS score").distinct()
    )
    scores = _run_power_iteration(
        transitions, initial_scores, iterations, damping
    ).filter("node != entity")
    return scores.join(
        entity_edges.toDF("entity", "node"), ["entity", "node"], "left_anti"
    )


def katz_scores(
    adjacency: DataFrame, entity: str, max_length: int = 4, decay: float = 0.1
) -> DataFrame:
    """Compute the truncated Katz index from ``entity`` to the nodes not adjacent to it.

    ``walks_<n>`` counts the walks of length ``n``, starting at 2, and is weighted by ``decay ** n``.
    """
    lengths = range(2, max_length + 1)
    neighbors = adjacency.filter(col("node") == entity).selectExpr("neighbor AS node")
    frontier = all_walks = neighbors.selectExpr("node", "1 AS length", "1L AS walks")
    with placed(adjacency) as graph:
        for _ in lengths:
            extended_walks = graph.send(frontier).groupBy(
                "node", expr("length + 1 AS length")
            )
            frontier = materialize(extended_walks.agg(F.sum("walks").alias("walks")))
            all_walks = all_walks.union(frontier)
    non_neighbor_walks = all_walks.filter(col("node") != entity).join(
        neighbors, "node", "left_anti"
    )
    walk_counts = non_neighbor_walks.groupBy("node").agg(
        *[expr(f"sum(if(length = {n}, walks, 0)) AS walks_{n}") for n in lengths]
    )
    return walk_counts.withColumn(
        "score", sum(col(f"walks_{n}") * decay**n for n in lengths)
    )


def _compute_transition_probabilities(weighted_edges: DataFrame) -> DataFrame:
    """Compute each edge's ``share``: its count divided by its source's weighted out-degree."""
    out_degrees = materialize(
        weighted_edges.groupBy("node").agg(F.sum("edges").alias("total"))
    )
    transitions = weighted_edges.join(out_degrees, "node").selectExpr(
        "node", "neighbor", "edges / total AS share"
    )
    return materialize(transitions)


def _run_power_iteration(
    transitions: DataFrame, initial_scores: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run power iteration, restarting from ``initial_scores`` with probability ``1 - damping``."""
    key_cols = [name for name in initial_scores.columns if name != "score"]
    restart_scores = initial_scores.withColumn("score", col("score") * (1 - damping))
    contribution = (col("score") * col("share") * damping).alias("score")
    total_score = F.sum("score").alias("score")
    with placed(transitions) as graph:

        def update_scores(scores: DataFrame) -> DataFrame:
            messages = graph.send(scores).select(*key_cols, contribution)
            return (
                messages.unionByName(restart_scores).groupBy(*key_cols).agg(total_score)
            )

        return iterate(initial_scores, update_scores, iterations)
