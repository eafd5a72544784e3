"""Find each node's top candidates through hubs, without joining all pairs of hub neighbours.

Nodes connected to the same hubs with the same weights share a *profile*, and have the same weight
to any other node. Profiles are therefore compared instead of nodes, and each profile ranks its top
candidates once, in a queue that is just long enough to serve all of its nodes.

With many hubs, nearly every node has a unique profile. Profiles with few hubs and low weights are
therefore joined on their hub subsets, which are bounded in number. Only a profile with many hubs or
high weights is compared pairwise with every profile that shares a hub.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    flatten,
    getbit,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkscout.functions.lists import jaccard_similarity
from linkscout.functions.pairs import within_cap
from linkscout.operators.ordering import (
    shortlist_allowed_entries,
    top_k_per_group,
    with_global_rank,
)
from linkscout.operators.skew import Tiling, repartition_for_fanout, tiled_join
from linkscout.scratch import materialize

# Long rank ranges are exploded in chunks of this size to avoid building large arrays.
_RANK_CHUNK_SIZE = 10_000

# Maximum number of hubs a profile can have for its subsets to be enumerated.
MAX_SUBSET_HUBS = 10

# Queues up to this length are truncated before the shuffle; Spark pushes down no larger limit.
_SHORT_QUEUE_THRESHOLD = 1000

# Maximum number of directions through a hub. A pairwise join matches profiles once per direction.
_NUM_DIRECTIONS = 2

_REACHABLE_PROFILE_COLS = ["queue", "needed", "first", "size", "head"]


def shortlist_hub_candidates(
    hub_edges: DataFrame, excluded_pairs: DataFrame, k: int, cap: int | None = None
) -> DataFrame:
    """Return a shortlist (``node``, ``other``, ``weight``) covering each node's allowed top ``k``.

    Args:
        hub_edges: one row per ``node`` and ``hub``, with arrays of ``outward`` and ``inward``
            weights, one per direction through the hub. The weight from one node to another is the
            dot product of its outward and the other's inward weights, summed over their hubs.
        excluded_pairs: the (``node``, ``other``) pairs to exclude. Self pairs are always
            excluded.
        k: number of candidates per node, ordered by descending weight and then by ``other``.
        cap: candidates with this weight or more are skipped.

    Weights are exact for the top ``k``; those of any further entries may be underestimated.
    """
    hub_edges = materialize(hub_edges)
    digests = [
        bit_xor(xxhash64(lit(seed), "hub", "outward", "inward")) for seed in (1, 2)
    ]
    profiles = hub_edges.groupBy("node").agg(concat_ws(":", *digests).alias("queue"))
    members = with_global_rank(profiles, ["queue", "node"])
    node_queues = members.drop("rank")
    excluded_pairs = excluded_pairs.select("node", "other").union(
        node_queues.select("node", "node")
    )

    profile_stats = materialize(
        members.join(excluded_pairs.groupBy("node").count(), "node")
        .groupBy("queue")
        .agg(
            F.min("rank").alias("first"),
            count("*").alias("size"),
            (F.max("count") + k).alias("needed"),
        )
    )
    representatives = profile_stats.join(
        members.selectExpr("node", "rank AS first"), "first"
    )
    profile_edges = hub_edges.join(representatives, "node").withColumnRenamed(
        "node", "head"
    )
    candidate_ranks = materialize(
        _explode_rank_ranges(
            _select_top_rank_ranges(
                _find_reachable_profiles(materialize(profile_edges), cap)
            )
        )
    )
    candidates = candidate_ranks.join(
        members.selectExpr("rank", "node AS other"), "rank"
    )
    queue_entries = with_global_rank(
        candidates.drop("rank"), ["queue", desc("weight"), "other"]
    )
    return shortlist_allowed_entries(node_queues, queue_entries, excluded_pairs, k)


def _find_reachable_profiles(profile_edges: DataFrame, cap: int | None) -> DataFrame:
    """Return reachable profiles (``first``, ``size``, ``head``), including all a queue needs."""
    # By Cauchy-Schwarz, two profiles with squared norms below the cap have a weight below it too.
    max_squared_norm = greatest(
        *[F.sum(jaccard_similarity(side, side)) for side in ("outward", "inward")]
    )
    is_simple = (count("*") <= MAX_SUBSET_HUBS) & (
        max_squared_norm < (math.inf if cap is None else cap)
    )
    profile_flags = profile_edges.groupBy("queue").agg(is_simple.alias("simple"))
    profile_edges = materialize(profile_edges.join(profile_flags, "queue"))
    simple_edges = profile_edges.filter("simple")
    complex_edges = profile_edges.filter("NOT simple")
    subset_matches = _find_reachable_by_subsets(simple_edges)
    if subset_matches is None:
        return _find_reachable_pairwise(profile_edges, profile_edges).filter(
            within_cap("weight", cap)
        )
    if complex_edges.isEmpty():
        return subset_matches
    pairwise_matches = _find_reachable_pairwise(complex_edges, profile_edges).union(
        _find_reachable_pairwise(simple_edges, complex_edges)
    )
    return subset_matches.union(pairwise_matches.filter(within_cap("weight", cap)))


def _find_reachable_pairwise(
    source_edges: DataFrame, target_edges: DataFrame
) -> DataFrame:
    outgoing = source_edges.selectExpr(
        "queue", "needed", "hub", "posexplode(outward) AS (way, outward)"
    )
    incoming = target_edges.selectExpr(
        "first", "size", "head", "hub", "posexplode(inward) (way, inward)"
    )
    joined = tiled_join(
        outgoing.filter("outward > 0"), incoming.filter("inward > 0"), ["hub", "way"]
    )
    by_profile_pair = joined.groupBy(*_REACHABLE_PROFILE_COLS)
    return by_profile_pair.agg(expr("sum(outward * inward) AS weight"))


def _find_reachable_by_subsets(profile_edges: DataFrame) -> DataFrame | None:
    """Find reachable profiles via *classes*: profiles with equal inward weights on a hub subset.

    A source profile with those hubs has the same lower bound on its weight to every class member,
    and the bound is exact if they share no other hub. It therefore needs only the first few members
    of each class, and can skip any class with a lower weight than one that fills its queue alone.

    Returns ``None`` if the weights vary so much that a pairwise comparison is cheaper.
    """
    sorted_edges = sort_array(collect_list(struct("hub", "outward", "inward"))).alias(
        "ties"
    )
    profiles = (
        repartition_for_fanout(profile_edges, "queue")
        .groupBy(*_REACHABLE_PROFILE_COLS)
        .agg(sorted_edges)
    )
    target_subsets = _explode_hub_subsets(profiles, "inward").select(
        "hubs", "inward", "head", "first", "size"
    )
    ranked_targets = with_global_rank(target_subsets, ["hubs", "inward", "head"])
    classes = ranked_targets.groupBy("hubs", "inward").agg(
        F.min("rank").alias("first"),
        count("*").alias("profiles"),
        F.sum("size").alias("nodes"),
    )
    source_subsets = materialize(
        _explode_hub_subsets(profiles, "outward").select(
            "queue", "needed", "hubs", "outward"
        )
    )
    classes = materialize(classes)
    tiling = Tiling.gauge(source_subsets, classes, ["hubs"])
    if (
        tiling.work
        > _NUM_DIRECTIONS * Tiling.gauge(profile_edges, profile_edges, ["hub"]).work
    ):
        return None
    weight_expr = "aggregate(zip_with(outward, inward, (x, y) -> x * y), 0L, (sum, it) -> sum + it)"
    class_matches = materialize(
        tiling.join(source_subsets, classes).selectExpr(
            "queue",
            "needed",
            f"{weight_expr} AS weight",
            "first",
            "first + least(profiles, needed) - 1 AS last",
            "nodes >= needed AS fills",
        )
    )
    weight_thresholds = class_matches.groupBy("queue").agg(
        expr("greatest(max(if(fills, weight, 0)), 1) AS floor")
    )
    rank_ranges = (
        class_matches.join(weight_thresholds, "queue")
        .filter("weight >= floor")
        .drop("fills", "floor")
    )
    candidates = _explode_rank_ranges(rank_ranges).join(
        ranked_targets.select("rank", "first", "size", "head"), "rank"
    )
    return candidates.groupBy(*_REACHABLE_PROFILE_COLS).agg(
        F.max("weight").alias("weight")
    )


def _explode_hub_subsets(profiles: DataFrame, direction: str) -> DataFrame:
    """Return one row per non-empty subset of a profile's ``hubs``, with one direction's weights."""

    def is_in_subset(edge: Column, index: Column) -> Column:
        return getbit("mask", index) == 1

    masked = profiles.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(ties)) - 1)) AS mask"
    )
    return masked.withColumn("ties", F.filter("ties", is_in_subset)).withColumns(
        {"hubs": col("ties.hub"), direction: flatten(col("ties")[direction])}
    )


def _select_top_rank_ranges(reachable_profiles: DataFrame) -> DataFrame:
    """Return the member rank ranges (``first`` to ``last``) of each queue's top profiles.

    A profile's ``head`` is its smallest node, which outranks all members of later profiles.
    Long queues rank each profile in its own window partition, which prunes nothing but avoids skew.
    """
    salted = reachable_profiles.withColumn(
        "alone", when(col("needed") > _SHORT_QUEUE_THRESHOLD, col("first"))
    )
    ranked = top_k_per_group(
        salted, ["queue", "alone"], [desc("weight"), "head"], _SHORT_QUEUE_THRESHOLD
    )
    last_rank_expr = "first + least(size, needed - rank + 1) - 1 AS last"
    return ranked.selectExpr("queue", "weight", "first", last_rank_expr).filter(
        "first <= last"
    )


def _explode_rank_ranges(rank_ranges: DataFrame) -> DataFrame:
    """Explode each inclusive range from ``first`` to ``last`` into one row per ``rank``."""
    chunks = rank_ranges.selectExpr(
        "*", f"explode(sequence(first, last, {_RANK_CHUNK_SIZE})) AS start"
    )
    rank_expr = (
        f"explode(sequence(start, least(start + {_RANK_CHUNK_SIZE - 1}, last))) AS rank"
    )
    return chunks.selectExpr("*", rank_expr).drop("first", "last", "start")
