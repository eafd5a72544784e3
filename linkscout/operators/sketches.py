"""Bounded-memory estimators for metrics that cost as much as full discovery to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    pmod,
    size,
    when,
    xxhash64,
)

from linkscout.functions.columns import named, coalesce_zero, union_by_name
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, pair_of
from linkscout.operators.edges import (
    explode_by_endpoint,
    directed_steps,
    join_endpoint_attributes,
)
from linkscout.operators.evaluation import weights_by_side
from linkscout.operators.ordering import top_k_per_group, with_global_rank
from linkscout.operators.skew import tiled_join
from linkscout.operators.walks import pair_counts
from linkscout.scratch import materialize

_MAX_POSITION = 2**31 - 1
_COUNTERS_PER_HEAVY_PAIR = 64


def estimate_overlap(relations: DataFrame, sketch_size: int = 256) -> DataFrame:
    """Add ``jaccard_estimate``: the neighbourhood overlap of each pair within ``relations``.

    Each node gets a bottom-k MinHash sketch of its neighbours. Up to the lower of two nodes'
    cutoffs both sketches are complete, so they form a uniform sample of the union. The standard
    error is at most ``0.5 / sqrt(sketch_size)``, and 0 when both neighbourhoods fit their sketches.

    To reduce shuffle size, each 64-bit hash is replaced by its 32-bit rank among all node hashes,
    and only the smaller of a pair's two sketches is shuffled with the pair.
    """
    relations = materialize(relations, compression="zstd")
    nodes = materialize(
        explode_by_endpoint(relations.select(*PAIR_COLUMNS)).groupBy("node").count()
    )
    ranked_nodes = with_global_rank(nodes, [xxhash64("node"), "node"])
    ranked_pairs = join_endpoint_attributes(
        relations, ranked_nodes.selectExpr("node", "count", "int(rank) AS place")
    )
    extra_cols = [named(name) for name in relations.drop(*PAIR_COLUMNS).columns]
    endpoints = [
        "if(_from_a, a_place, b_place) AS near",
        "if(_from_a, b_place, a_place) AS far",
    ]
    oriented = ranked_pairs.select(
        *extra_cols, *map(expr, ["a_count <= b_count AS _from_a", *endpoints])
    )
    pairs = materialize(oriented, compression="zstd")

    adjacency = explode_by_endpoint(
        pairs.select("near", "far").toDF(*PAIR_COLUMNS), "place", "h"
    )
    cutoff = when(count("*") == sketch_size, F.max("h")).otherwise(_MAX_POSITION)
    sketches = materialize(
        top_k_per_group(adjacency, ["place"], ["h"], sketch_size)
        .groupBy("place")
        .agg(collect_list("h").alias("hashes"), cutoff.alias("cutoff"))
        .join(ranked_nodes.selectExpr("int(rank) AS place", "node"), "place")
    )

    def prefix_sketches(endpoint: str) -> DataFrame:
        return sketches.toDF(
            endpoint, *[f"{endpoint}_{name}" for name in sketches.columns[1:]]
        )

    def get_sample_size(own: str, other: str) -> Column:
        limit = col(f"{other}_cutoff")
        truncated_size = size(F.filter(f"{own}_hashes", lambda h: h <= limit))
        return when(col(f"{own}_cutoff") <= limit, size(f"{own}_hashes")).otherwise(
            truncated_size
        )

    node_choices = {"a_node": "near_node, far_node", "b_node": "far_node, near_node"}
    joined = pairs.join(prefix_sketches("near"), "near").join(
        prefix_sketches("far"), "far"
    )
    joined = joined.withColumns(
        {
            name: expr(f"if(_from_a, {choices})")
            for name, choices in node_choices.items()
        }
    )
    intersection_size = size(array_intersect("near_hashes", "far_hashes"))
    estimate = intersection_size / (
        get_sample_size("near", "far")
        + get_sample_size("far", "near")
        - intersection_size
    )
    return joined.select(*relations.columns, estimate.alias("jaccard_estimate"))


def estimate_weight_quantiles(
    edge_counts: DataFrame, per_milles: list[int]
) -> DataFrame:
    """Estimate uncapped pair weight quantiles per side, with rank error at most 0.05 per mille."""
    quantiles = [per_mille / 1000 for per_mille in per_milles]
    by_side = weights_by_side(pair_counts(edge_counts)).groupBy("side")
    summary = by_side.agg(
        lit(per_milles).alias("per_mille"),
        percentile_approx(WEIGHT, quantiles, accuracy=20_000).alias("weight_estimate"),
        count("*").alias("pairs"),
    )
    return summary.select(
        "side", inline(arrays_zip("per_mille", "weight_estimate")), "pairs"
    )


def find_heavy_hitter_pairs(edges: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the pairs with at least ``1 / one_in`` of all edges, and their exact ``edges`` counts.

    The first pass hashes pairs into a fixed number of buckets. A heavy hitter's bucket must reach
    the threshold, and at most ``one_in`` buckets can, so the second pass counts only their pairs.
    """
    bucket = pmod(xxhash64(*PAIR_COLUMNS), lit(_COUNTERS_PER_HEAVY_PAIR * one_in))
    pairs = edges.select(*pair_of("src", "dst")).withColumn("counter", bucket)
    bucket_counts = materialize(pairs.groupBy("counter").agg(count("*").alias("edges")))
    (total,) = bucket_counts.agg(coalesce_zero(F.sum("edges"))).first()
    is_heavy = col("edges") * one_in >= total
    candidates = pairs.join(
        broadcast(bucket_counts.filter(is_heavy)), "counter", "left_semi"
    )
    return (
        candidates.groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("edges"))
        .filter(is_heavy)
    )


def estimate_discovery_size(
    group_counts: DataFrame, group_col: str, min_sample: int = 20_000
) -> DataFrame:
    """Return exact ``walks`` and estimated known and candidate pair counts per ``group_col`` value.

    An extra row with a null group covers all edges. The relative standard error of the candidate
    estimate is at most about ``1 / sqrt(min_sample)``.
    """
    overall = materialize(
        group_counts.groupBy("src", "dst").agg(F.sum("edges").alias("edges"))
    )
    # Hash the group to get a null-safe join key, since the null group represents all edges.
    scope = xxhash64(group_col).alias("scope")
    counts = union_by_name(group_counts.dropna(subset=group_col), overall).select(
        "*", scope
    )
    node_totals = (
        directed_steps(counts)
        .groupBy("scope", "node")
        .agg(
            expr("sum(if(forward, edges, 0)) * sum(if(forward, 0, edges)) AS walks"),
            expr("count_if(forward) * count_if(NOT forward) AS routes"),
        )
    )
    exact_totals = node_totals.groupBy("scope").agg(
        *[F.sum(name).alias(name) for name in ("walks", "routes")]
    )
    approx_pair_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64(*pair_of("src", "dst")), 14)
    )
    known_estimates = counts.groupBy("scope", group_col).agg(
        approx_pair_count.alias("known_estimate")
    )
    totals = materialize(exact_totals.join(known_estimates, "scope"))
    sizes = totals.join(_estimate_candidates(counts, totals, min_sample), "scope")
    padded_groups = union_by_name(sizes, counts.sparkSession.range(1)).groupBy(
        group_col
    )
    metric_cols = ["walks", "known_estimate", "candidate_estimate"]
    return padded_groups.agg(
        *[coalesce_zero(F.max(name)).alias(name) for name in metric_cols]
    )


def _estimate_candidates(
    counts: DataFrame, totals: DataFrame, min_sample: int
) -> DataFrame:
    """Estimate the candidate pair count from a hash sample, generating only the sampled pairs.

    A pair is sampled if its endpoint hashes sum to a multiple of ``rate``. This condition is part
    of the join key, so the join emits one in ``rate`` paths. If a group's sample is too small
    because many paths connect the same pairs, the group is retried with a smaller ``rate``.
    """

    def to_odd_rate(rate: Column) -> Column:
        # With an even rate, a self pair would be sampled twice as often as the others.
        return floor(rate).bitwiseOR(1).alias("rate")

    hashed = counts.selectExpr("scope", "xxhash64(src) AS src", "xxhash64(dst) AS dst")
    estimates = []
    pending = totals.select("scope", to_odd_rate(col("routes") / (4 * min_sample)))
    while True:
        with_rate = hashed.join(pending, "scope")
        first_hop = with_rate.selectExpr(
            "xxhash64(scope, dst, pmod(src, rate)) AS key", "scope", "src"
        )
        second_hop = with_rate.selectExpr(
            "xxhash64(scope, src, pmod(-(dst % rate), rate)) AS key", "dst"
        )
        paths = tiled_join(first_hop, second_hop, ["key"])
        sample_counts = (
            paths.select("scope", *pair_of("src", "dst"))
            .distinct()
            .groupBy("scope")
            .count()
        )
        attempt = materialize(pending.join(sample_counts, "scope", "left"))
        is_complete = (coalesce_zero("count") >= min_sample) | (col("rate") == 1)
        estimate = (coalesce_zero("count") * col("rate")).alias("candidate_estimate")
        estimates.append(attempt.filter(is_complete).select("scope", estimate))
        pending = attempt.filter(~is_complete).select(
            "scope", to_odd_rate(col("rate") / 8)
        )
        if pending.isEmpty():
            return union_by_name(*estimates)
