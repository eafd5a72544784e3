"""Discovery evaluation: cap sensitivity, cumulative results by batch, and backtesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from linkscout.functions.columns import coalesce_zero, union_by_name
from linkscout.functions.pairs import (
    DEFAULT_CAP,
    PAIR_COLUMNS,
    WEIGHT,
    weight_desc_order,
    within_cap,
)
from linkscout.operators.discovery import DEFAULT_CAPS, Caps
from linkscout.operators.ordering import top_k_ranked
from linkscout.operators.walks import (
    join_steps,
    pair_counts,
    sum_by_pair,
    clip_counts,
    two_step_paths,
)
from linkscout.scratch import materialize


def weights_by_side(counts: DataFrame) -> DataFrame:
    """Unpivot ``pair_counts`` output to one row per pair and ``side`` with a positive weight."""
    unpivot_expr = expr(
        f"stack(2, 'known', edges, 'candidate', walks) AS (side, {WEIGHT})"
    )
    return counts.select("*", unpivot_expr).filter(col(WEIGHT) > 0)


def capped_pairs(edge_counts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Return the pairs ``cap`` drops on each side; ``comes_back`` flags those reported as novel."""
    dropped_pairs = weights_by_side(pair_counts(edge_counts)).filter(col(WEIGHT) >= cap)
    return dropped_pairs.select(
        "side", *PAIR_COLUMNS, WEIGHT, Caps(cap, cap).is_novel().alias("comes_back")
    )


def compare_caps(edge_counts: DataFrame, caps: Sequence[int | None]) -> DataFrame:
    """Count the pairs retained under each cap in a single pass; a ``None`` cap is reported as 0."""

    def build_summary(cap: int | None) -> Column:
        uniform_caps = Caps(cap, cap)
        false_novel_count = count_if(uniform_caps.is_novel() & (col("edges") > 0))
        return struct(
            lit(cap or 0).alias("cap"),
            *_pair_count_aggregates(uniform_caps, "edges", "walks"),
            false_novel_count.alias("false_novel_pairs"),
        )

    return _aggregate_to_rows(
        pair_counts(edge_counts), [build_summary(cap) for cap in caps]
    )


def discovery_history(
    batch_counts: DataFrame, batches: Sequence[int], caps: Caps = DEFAULT_CAPS
) -> DataFrame:
    """Count the known, candidate and novel pairs as of each batch in ``batches``.

    ``batch_counts`` holds edge counts grouped by ``batch_no``. Cumulative counts are pivoted to one
    column per batch, so a single join covers all batches.
    """
    batch_indices = range(len(batches))
    cumulative_sums = [
        expr(f"sum(if(batch_no <= {batch:d}, edges, 0)) AS edges_{i}")
        for i, batch in enumerate(batches)
    ]
    counts_in_range = batch_counts.filter(col("batch_no") <= max(batches))
    totals = counts_in_range.groupBy("src", "dst").agg(*cumulative_sums)
    edges = materialize(clip_counts(totals, caps.highest, *totals.columns[2:]))
    paths = join_steps(edges, edges).selectExpr(
        "src",
        "dst",
        *[f"first_edges_{i} * second_edges_{i} AS walks_{i}" for i in batch_indices],
    )
    paths_and_edges = union_by_name(paths, edges)

    def build_summary(i: int) -> Column:
        edges_col, walks_col = f"edges_{i}", f"walks_{i}"
        novel_weight = F.sum(when(caps.is_novel(edges_col, walks_col), col(walks_col)))
        return struct(
            lit(batches[i]).alias("batch_no"),
            *_pair_count_aggregates(caps, edges_col, walks_col),
            coalesce_zero(novel_weight).alias("novel_weight"),
        )

    return _aggregate_to_rows(
        sum_by_pair(paths_and_edges, *paths_and_edges.columns[2:]),
        [build_summary(i) for i in batch_indices],
    )


def backtest(
    train_counts: DataFrame,
    test_counts: DataFrame,
    depths: Sequence[int],
    caps: Caps = DEFAULT_CAPS,
) -> DataFrame:
    """Score discoveries from ``train_counts`` against pairs first seen in the later ``test_counts``.

    Returns one row for the top ``k`` predictions by weight for each ``k`` in ``depths``, plus a row
    with ``k`` = 0 for all predictions. Self-pairs are excluded.
    """
    paths = two_step_paths(clip_counts(train_counts, caps.candidate))
    paths_and_edges = union_by_name(
        paths, train_counts, test_counts.withColumnRenamed("edges", "later")
    ).filter("src != dst")
    labeled_pairs = materialize(
        sum_by_pair(paths_and_edges, "edges", "walks", "later").select(
            *PAIR_COLUMNS,
            col("walks").alias(WEIGHT),
            caps.is_novel().alias("predicted"),
            expr("later > 0 AND edges = 0 AS came_true"),
        )
    )

    def build_summary(k: int, is_included: Column) -> Column:
        return struct(
            lit(k).alias("k"),
            count_if(is_included).alias("predicted"),
            count_if(is_included & col("came_true")).alias("hits"),
        )

    top_predictions = top_k_ranked(
        labeled_pairs.filter("predicted"), weight_desc_order(), max(depths)
    )
    metrics_at_k = _aggregate_to_rows(
        top_predictions, [build_summary(k, col("rank") <= k) for k in depths]
    )
    overall_metrics = _aggregate_to_rows(
        labeled_pairs, [build_summary(0, col("predicted"))]
    )
    actual_positives = labeled_pairs.agg(count_if("came_true")).scalar()
    return metrics_at_k.union(overall_metrics).withColumns(
        {
            "hit_rate": try_divide("hits", "predicted"),
            "recall": try_divide("hits", actual_positives),
        }
    )


def _pair_count_aggregates(caps: Caps, edges_col: str, walks_col: str) -> list[Column]:
    is_known = within_cap(edges_col, caps.known)
    is_candidate = within_cap(walks_col, caps.candidate)
    return [
        count_if(is_known).alias("known_pairs"),
        count_if(is_candidate).alias("candidate_pairs"),
        count_if(is_candidate & ~is_known).alias("novel_pairs"),
    ]


def _aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if ``df`` is empty."""
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
