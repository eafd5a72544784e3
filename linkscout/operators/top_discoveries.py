"""Top-k discovery, for callers that need only the highest-weight results.

A *hub* is a node whose in-degree and out-degree are so high that the pairs it connects far
outnumber the edges in the graph. Without hubs, these operators rank the full discovery output. With
hubs, they return identical rows while pruning most hub pairs. Edge endpoints must not be null.

Custom validators may reject any pair, so they disable pruning and every pair is validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from linkscout.functions.columns import union_by_name
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, pair_of
from linkscout.operators.discovery import DEFAULT_CAPS, Caps, discover, novel_links
from linkscout.operators.edges import explode_by_endpoint, directed_steps, node_ids
from linkscout.operators.evidence import DEFAULT_BUNDLE, HookBundle
from linkscout.operators.hubs import shortlist_hub_candidates
from linkscout.operators.ranking import (
    EXPORT_SIZE,
    LINKS_PER_ENTITY,
    to_entity_links,
    strongest,
    top_links,
)
from linkscout.operators.relations import canonical_pair
from linkscout.operators.skew import Tiling
from linkscout.operators.walks import (
    TwoHopSubgraph,
    plan_step_tiling,
    sum_by_pair,
    clip_counts,
    two_step_paths,
    count_walks_from_steps,
)
from linkscout.scratch import materialize

# Hot middle nodes are pruned as hubs if together they produce more than this many paths per edge.
CROSSROADS_ROUTES_PER_EDGE = 16


def strongest_links(
    edge_counts: DataFrame,
    k: int = LINKS_PER_ENTITY,
    caps: Caps = DEFAULT_CAPS,
    entities: DataFrame | None = None,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> DataFrame:
    """Return the top ``k`` novel links by weight, with ``rank``, for all or the given entities."""
    if entities is None:
        tiling = plan_step_tiling(edge_counts, edge_counts)
        hubs = _find_prunable_hubs(tiling, edge_counts, hooks)
        if hubs is None:
            return top_links(
                to_entity_links(discover(edge_counts, hooks, caps, tiling)), k
            )
        return top_links(
            to_entity_links(_shortlist_novel_pairs(edge_counts, hubs, k, caps)), k
        )

    subgraph = TwoHopSubgraph.of(entities, clip_counts(edge_counts, caps.highest))
    if (
        _find_prunable_hubs(subgraph.tiling, subgraph.second.filter("forward"), hooks)
        is None
    ):
        return top_links(novel_links(subgraph, caps, hooks), k)
    return strongest_links(subgraph.edge_counts(), k, caps).join(
        entities, "entity", "left_semi"
    )


def strongest_discoveries(
    edge_counts: DataFrame,
    k: int = EXPORT_SIZE,
    caps: Caps = DEFAULT_CAPS,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> DataFrame:
    """Return the top ``k`` novel pairs ordered by weight, with node ids cast to strings."""
    if hooks.validates:
        edge_counts = edge_counts.select(*node_ids(edge_counts, "src", "dst"), "edges")
    tiling = plan_step_tiling(edge_counts, edge_counts)
    hubs = _find_prunable_hubs(tiling, edge_counts, hooks)
    if hubs is None:
        novel = discover(edge_counts, hooks, caps, tiling)
        return strongest(novel.select(*canonical_pair(novel, *PAIR_COLUMNS), WEIGHT), k)

    edges = edge_counts.select(*node_ids(edge_counts, "src", "dst"), "edges")
    hubs = hubs.selectExpr("string(middle) AS middle")
    top_pairs = materialize(
        strongest(_shortlist_novel_pairs(edges, hubs, LINKS_PER_ENTITY, caps), k)
    )
    # A pair can be missing only if both endpoints have a full shortlist of better pairs in the top k.
    link_counts = explode_by_endpoint(top_pairs).groupBy("node").count()
    saturated_nodes = materialize(
        link_counts.filter(col("count") >= LINKS_PER_ENTITY).select("node")
    )
    return strongest(
        _max_weight_per_pair(
            top_pairs.union(_find_novel_pairs_among(edges, saturated_nodes, caps))
        ),
        k,
    )


def _find_prunable_hubs(
    tiling: Tiling, edges: DataFrame, hooks: HookBundle
) -> DataFrame | None:
    """Return the join's hot middle nodes if pruning is safe and worthwhile, otherwise ``None``."""
    if tiling.hot_keys is None or hooks.validates:
        return None
    (estimated_paths,) = tiling.hot_keys.agg(F.sum("_work")).first()
    should_prune = estimated_paths > CROSSROADS_ROUTES_PER_EDGE * edges.count()
    return tiling.hot_keys.select("middle") if should_prune else None


def _shortlist_novel_pairs(
    edge_counts: DataFrame, hubs: DataFrame, k: int, caps: Caps
) -> DataFrame:
    """Return a shortlist of novel pairs that includes each node's top ``k`` with exact weights.

    Considers all pairs connected by an edge or a non-hub middle node, plus the top hub-only pairs.
    """
    edges = clip_counts(edge_counts, caps.highest)
    hub_steps = materialize(
        directed_steps(edges).join(hubs.toDF("neighbor"), "neighbor")
    )
    non_hub_edges = materialize(edges.join(hubs.toDF("dst"), "dst", "left_anti"))
    self_pairs = hub_steps.selectExpr("node AS src", "node AS dst")
    base_counts = materialize(
        sum_by_pair(
            union_by_name(two_step_paths(non_hub_edges, edges), edges, self_pairs),
            "edges",
            "walks",
        )
    )
    by_pair = union_by_name(
        base_counts, count_walks_from_steps(base_counts, hub_steps)
    ).groupBy(*PAIR_COLUMNS)
    totals = materialize(
        by_pair.agg(*[F.sum(name).alias(name) for name in ("edges", "walks")])
    )

    to_hub, from_hub = (
        expr(f"sum(if({direction}, edges, 0))")
        for direction in ("forward", "NOT forward")
    )
    hub_weights = hub_steps.groupBy("node", col("neighbor").alias("hub")).agg(
        array(to_hub, from_hub).alias("outward"),
        array(from_hub, to_hub).alias("inward"),
    )
    excluded = explode_by_endpoint(totals.filter(~caps.is_novel()), far="other")
    hub_candidates = shortlist_hub_candidates(hub_weights, excluded, k, caps.candidate)
    candidates = _filter_novel_pairs(totals, caps).union(
        hub_candidates.select(*pair_of("node", "other"), "weight")
    )
    return _max_weight_per_pair(candidates)


def _max_weight_per_pair(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*PAIR_COLUMNS).agg(F.max(WEIGHT).alias(WEIGHT))


def _find_novel_pairs_among(
    edge_counts: DataFrame, nodes: DataFrame, caps: Caps
) -> DataFrame:
    edges = clip_counts(edge_counts, caps.highest)
    first_hop, second_hop = (
        edges.join(nodes.toDF(endpoint), endpoint, "left_semi")
        for endpoint in ("src", "dst")
    )
    return _filter_novel_pairs(
        sum_by_pair(
            union_by_name(two_step_paths(first_hop, second_hop), first_hop),
            "edges",
            "walks",
        ),
        caps,
    )


def _filter_novel_pairs(counts: DataFrame, caps: Caps) -> DataFrame:
    return counts.filter(caps.is_novel()).select(
        *PAIR_COLUMNS, col("walks").alias(WEIGHT)
    )
