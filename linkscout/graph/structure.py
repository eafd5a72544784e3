"""Graph structure metrics: connected components, k-cores, communities and triangle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from linkscout.functions.pairs import PAIR_COLUMNS, pair_of
from linkscout.graph.propagation import ITERATIONS_PER_PLAN, iterate, placed, with_loops
from linkscout.operators.edges import (
    compute_degrees,
    explode_both_directions,
    distinct_nodes,
)
from linkscout.operators.similarity import with_neighborhood_overlap
from linkscout.scratch import materialize


def components(edge_counts: DataFrame) -> DataFrame:
    """Return each ``node`` with its connected component's smallest node (``group``) and ``size``.

    Uses randomized contraction: each node is merged into the node with the smallest hash among
    itself and its neighbours, and this repeats on the contracted graph with a new hash seed. The
    graph shrinks by a constant factor per iteration, regardless of its diameter
    (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    contractions = []
    edges = edge_counts.filter("src != dst").select("src", "dst").toDF(*PAIR_COLUMNS)
    while not edges.isEmpty():
        hashed_endpoints = [
            struct(
                xxhash64(lit(len(contractions)), endpoint).alias("lot"),
                col(endpoint).alias("leader"),
            )
            for endpoint in ("node", "neighbor")
        ]
        by_node = edges.select(explode_both_directions(*PAIR_COLUMNS)).groupBy("node")
        leaders = materialize(
            by_node.agg(F.min(least(*hashed_endpoints))["leader"].alias("leader"))
        )
        contractions.append(leaders)
        contracted = edges.join(leaders.toDF("a_node", "a"), "a_node").join(
            leaders.toDF("b_node", "b"), "b_node"
        )
        edges = materialize(
            contracted.filter("a != b").select(*pair_of("a", "b")).distinct()
        )

    labels = distinct_nodes(edge_counts).selectExpr("node", "node AS leader")
    roots = None
    for leaders in reversed([labels, *contractions]):
        if roots is not None:
            with_roots = leaders.join(roots.toDF("leader", "root"), "leader", "left")
            leaders = with_roots.select(
                "node", coalesce("root", "leader").alias("leader")
            )
        roots = leaders
    return _assign_group_ids(materialize(roots.toDF("node", "label")))


def core_numbers(adjacency: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and exact ``core`` number.

    Each estimate starts at the node's degree and is updated to the largest k such that k of its
    neighbours have an estimate of at least k (their h-index). Estimates never increase, so they
    have converged once their sum stops changing.
    """
    node_degrees = compute_degrees(adjacency)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("core"))
    )
    candidate_core = least("core", cumulative_count).alias("core")
    with placed(adjacency) as graph:

        def update_cores(cores: DataFrame) -> DataFrame:
            candidates = graph.tally(cores, "core").select("node", candidate_core)
            return candidates.groupBy("node").agg(F.max("core").alias("core"))

        cores, previous_sum = node_degrees.toDF("node", "core"), -1
        while (current_sum := cores.agg(F.sum("core")).first()[0]) != previous_sum:
            cores, previous_sum = (
                iterate(cores, update_cores, ITERATIONS_PER_PLAN),
                current_sum,
            )
    return node_degrees.join(cores, "node")


def detect_communities(adjacency: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each ``node`` with its community's smallest node (``group``) and ``size``.

    Uses synchronous label propagation: each node takes the most frequent label among itself and
    its neighbours. Ties go to the smallest label, so the result is deterministic.
    """
    nodes = compute_degrees(adjacency).select("node")
    most_frequent_label = F.min(struct(-col("count"), "label"))["label"].alias("label")
    with placed(with_loops(adjacency, nodes)) as graph:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            return graph.tally(labels, "label").groupBy("node").agg(most_frequent_label)

        return _assign_group_ids(
            iterate(
                nodes.selectExpr("node", "node AS label"), propagate_labels, iterations
            )
        )


def clustering_coefficients(adjacency: DataFrame) -> DataFrame:
    """Count ``triangles`` per ``node`` and compute its local clustering coefficient."""
    edges = with_neighborhood_overlap(
        adjacency.filter("node < neighbor").toDF(*PAIR_COLUMNS), adjacency
    )
    endpoints = edges.select(explode(array(*PAIR_COLUMNS)).alias("node"), "shared")
    # Each triangle is counted twice per node, as a common neighbour on two of its edges.
    counts = endpoints.groupBy("node").agg(
        count("*").alias("degree"), expr("sum(shared) div 2 AS triangles")
    )
    possible_triangles = expr("degree / 2 * (degree - 1)")
    return counts.withColumn(
        "closure_rate", try_divide("triangles", possible_triangles)
    )


def _assign_group_ids(labels: DataFrame) -> DataFrame:
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return labels.join(materialize(groups), "label").drop("label")
