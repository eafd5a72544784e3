"""Link discovery: find candidate relations that are not already known."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct, when

from linkscout.functions.columns import union_by_name
from linkscout.functions.pairs import (
    DEFAULT_CAP,
    PAIR_COLUMNS,
    WEIGHT,
    pair_of,
    within_cap,
)
from linkscout.operators.evidence import (
    DEFAULT_BUNDLE,
    NO_HOOKS,
    HookBundle,
    Hooks,
    is_accepted,
    validate,
)
from linkscout.operators.relations import (
    build_relations_from_counts,
    with_repeated_witnesses,
)
from linkscout.operators.skew import Tiling
from linkscout.operators.walks import (
    TwoHopSubgraph,
    pair_counts,
    sum_by_pair,
    clip_counts,
    two_step_paths,
    count_walks_between,
)
from linkscout.scratch import materialize

# Extractor-specific column on candidates, excluded from the discovery output.
EXTRACTOR_TAG = "relation_identifier"


@dataclass(frozen=True)
class Caps:
    """Weights at which known and candidate pairs are dropped as noise; ``None`` disables a cap.

    A dropped known pair is treated as unknown, so it can be reported as novel.
    """

    known: int | None = DEFAULT_CAP
    candidate: int | None = DEFAULT_CAP

    @property
    def highest(self) -> int | None:
        """The larger of the two caps, or ``None`` if either is disabled."""
        return (
            None
            if None in (self.known, self.candidate)
            else max(self.known, self.candidate)
        )

    def is_novel(self, edges: str = "edges", walks: str = "walks") -> Column:
        """Return a predicate on the count columns for pairs that are candidates but not known."""
        return within_cap(walks, self.candidate) & ~within_cap(edges, self.known)


DEFAULT_CAPS = Caps()


def known_relations(
    edge_counts: DataFrame, hooks: Hooks = NO_HOOKS, cap: int | None = DEFAULT_CAP
) -> DataFrame:
    """Build relations from direct edges, weighted by edge count."""
    return build_relations_from_counts(
        sum_by_pair(edge_counts, "edges"), "edges", hooks, cap
    )


def candidate_relations(
    edge_counts: DataFrame, hooks: Hooks = NO_HOOKS, cap: int | None = DEFAULT_CAP
) -> DataFrame:
    """Build relations between the endpoints of two-hop walks, weighted by walk count."""
    paths = two_step_paths(clip_counts(edge_counts, cap))
    return build_relations_from_counts(sum_by_pair(paths, "walks"), "walks", hooks, cap)


def novel_relations(
    known: DataFrame, candidates: DataFrame, hooks: HookBundle = DEFAULT_BUNDLE
) -> DataFrame:
    """Return the valid ``candidates`` whose pair is not a valid ``known`` relation.

    The null pair and known relations that fail validation are treated as unknown.
    """
    known_pairs = validate(known, hooks.known.validator).select(*PAIR_COLUMNS)
    valid_candidates = validate(candidates, hooks.candidate.validator).drop(
        EXTRACTOR_TAG
    )
    return valid_candidates.join(known_pairs, PAIR_COLUMNS, "left_anti")


def classify_candidates(
    known: DataFrame, candidates: DataFrame, hooks: HookBundle = DEFAULT_BUNDLE
) -> DataFrame:
    """Label each candidate with an ``outcome`` of ``rejected``, ``known`` or ``novel``."""
    known_pairs = validate(known, hooks.known.validator).select(
        *PAIR_COLUMNS, lit("known").alias("_is")
    )
    outcome = when(is_accepted(hooks.candidate.validator), expr("nvl(_is, 'novel')"))
    joined = candidates.join(known_pairs.distinct(), PAIR_COLUMNS, "left")
    return joined.withColumn("outcome", outcome.otherwise("rejected")).drop("_is")


def discover(
    edge_counts: DataFrame,
    hooks: HookBundle = DEFAULT_BUNDLE,
    caps: Caps = DEFAULT_CAPS,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Find pairs that are two hops apart but not known to be related, weighted by walk count."""
    counts = pair_counts(clip_counts(edge_counts, caps.highest), tiling=tiling)
    return _novel_counts(counts, hooks, caps).select(
        *PAIR_COLUMNS, col("walks").alias(WEIGHT)
    )


def discover_for(
    edge_counts: DataFrame,
    entities: DataFrame,
    caps: Caps = DEFAULT_CAPS,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> DataFrame:
    """Find novel links (``entity``, ``other``) for ``entities`` without running full discovery."""
    return novel_links(
        TwoHopSubgraph.of(entities, clip_counts(edge_counts, caps.highest)), caps, hooks
    )


def novel_links(subgraph: TwoHopSubgraph, caps: Caps, hooks: HookBundle) -> DataFrame:
    """Find novel links (``entity``, ``other``) in the two-hop subgraph of a set of entities."""
    counts = subgraph.counts().select("*", *pair_of("entity", "other"))
    novel_pairs = _novel_counts(counts, hooks, caps)
    return novel_pairs.select("entity", "other", col("walks").alias(WEIGHT))


def explain_novel_pairs(edge_counts: DataFrame, caps: Caps = DEFAULT_CAPS) -> DataFrame:
    """Return novel pairs with their number of intermediate nodes and the one with the most walks."""
    paths = two_step_paths(clip_counts(edge_counts, caps.candidate))
    counts_by_middle = sum_by_pair(
        union_by_name(paths, edge_counts), "edges", "walks", by=["middle"]
    )
    pairs = counts_by_middle.groupBy(*PAIR_COLUMNS).agg(
        F.sum("edges").alias("edges"),
        F.sum("walks").alias(WEIGHT),
        count("middle").alias("middles"),
        F.min(struct(-col("walks"), "middle"))["middle"].alias("top_middle"),
        F.max("walks").alias("top_walks"),
    )
    return pairs.filter(caps.is_novel(walks=WEIGHT)).drop("edges")


def replicated_discoveries(
    site_counts: DataFrame, min_sites: int = 2, caps: Caps = DEFAULT_CAPS
) -> DataFrame:
    """Find pairs discovered independently by at least ``min_sites`` sites.

    ``site_counts`` holds edge counts grouped by ``site``.
    """
    is_novel = caps.is_novel()
    return (
        pair_counts(clip_counts(site_counts, caps.highest), by=["site"])
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count_if(is_novel).alias("sites"),
            F.sum(when(is_novel, col("walks"))).alias(WEIGHT),
            count_if(within_cap("edges", caps.known)).alias("sites_knowing"),
        )
        .filter(col("sites") >= min_sites)
    )


def discover_from_trusted_pairs(
    edge_counts: DataFrame, trusted_pairs: DataFrame, cap: int | None = DEFAULT_CAP
) -> DataFrame:
    """Run discovery using only ``trusted_pairs`` as known relations and to build walks.

    ``observed`` flags discovered pairs that have direct but untrusted edges.
    """
    keyed_edges = clip_counts(edge_counts, cap).select("*", *pair_of("src", "dst"))
    flagged_edges = materialize(
        keyed_edges.join(
            trusted_pairs.selectExpr(*PAIR_COLUMNS, "1L AS trusted"),
            PAIR_COLUMNS,
            "left",
        )
    )
    paths = two_step_paths(
        flagged_edges.filter("trusted = 1").select(*edge_counts.columns)
    )
    totals = sum_by_pair(
        union_by_name(paths, flagged_edges.drop(*PAIR_COLUMNS)),
        "walks",
        "edges",
        "trusted",
    )
    return totals.filter(within_cap("walks", cap) & (col("trusted") == 0)).select(
        *PAIR_COLUMNS, col("walks").alias(WEIGHT), (col("edges") > 0).alias("observed")
    )


def check_hypotheses(
    hypotheses: DataFrame, edge_counts: DataFrame, caps: Caps = DEFAULT_CAPS
) -> DataFrame:
    """Add ``edges``, ``walks`` and ``status`` columns to each hypothesized pair.

    The status is ``known``, ``novel`` or ``unsupported``.
    """
    hypotheses = materialize(hypotheses)
    hypothesis_counts = (
        hypotheses.join(sum_by_pair(edge_counts, "edges"), PAIR_COLUMNS, "left")
        .join(count_walks_between(hypotheses, edge_counts), PAIR_COLUMNS, "left")
        .fillna(0, ["edges", "walks"])
    )
    status = when(within_cap("edges", caps.known), "known").when(
        caps.is_novel(), "novel"
    )
    return hypothesis_counts.withColumn("status", status.otherwise("unsupported"))


def _novel_counts(counts: DataFrame, hooks: HookBundle, caps: Caps) -> DataFrame:
    """Keep pairs that are valid candidates by ``walks`` but not valid known relations by ``edges``."""
    side_configs = [
        ("walks", hooks.for_candidates, caps.candidate),
        ("edges", hooks.known, caps.known),
    ]
    if hooks.known.needs_lists or hooks.candidate.needs_lists:
        counts = materialize(counts)
        valid_candidates, known_pairs = (
            validate(
                with_repeated_witnesses(counts, count_col, side_hooks, cap),
                side_hooks.validator,
            )
            for count_col, side_hooks, cap in side_configs
        )
        return valid_candidates.join(known_pairs, PAIR_COLUMNS, "left_anti")
    is_candidate, is_known = (
        within_cap(count_col, cap)
        & side_hooks.accepts_repeats(struct(*PAIR_COLUMNS), col(count_col))
        for count_col, side_hooks, cap in side_configs
    )
    return counts.filter(is_candidate & (~is_known | isnull("a_node")))
