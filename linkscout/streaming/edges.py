"""Streaming jobs over edge lines (``batch_no``, ``line``)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    try_subtract,
)
from pyspark.sql.streaming import StreamingQuery

from linkscout.functions.pairs import (
    DEFAULT_CAP,
    PAIR_COLUMNS,
    WEIGHT,
    pair_of,
    within_cap,
)
from linkscout.jobs.refresh import compute_table_changes
from linkscout.operators.discovery import DEFAULT_CAPS, Caps
from linkscout.operators.edges import (
    directed_steps,
    line_edges,
    malformed_lines,
    merge_repeats,
    distinct_nodes,
)
from linkscout.operators.walks import find_paths_between
from linkscout.scratch import materialize
from linkscout.sources.store import Append, Change, Replace, TableStore, Upsert
from linkscout.streaming.runner import start_store_stream, stream_writer

KNOWN = "known"
ALERTS = "alerts"
STEP_LOG = "step_log"
REPORTED = "reported"
PROGRESS = "progress"


def start_known_relations(
    lines: DataFrame,
    output: str,
    quarantine: str,
    cap: int | None = DEFAULT_CAP,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert relations into the ``known`` table and append malformed lines to ``quarantine``.

    Pairs that reach the cap are deleted. Their counts stay in streaming state, so they are never
    reinserted.
    """
    pair_totals = (
        line_edges(lines)
        .groupBy(*pair_of("src", "dst"))
        .agg(
            count("*").alias(WEIGHT),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )

    def build_changes(updates: DataFrame, store: TableStore) -> dict[str, Change]:
        return {KNOWN: Upsert(updates, PAIR_COLUMNS, ~within_cap(WEIGHT, cap))}

    reject_writer = stream_writer(malformed_lines(lines), quarantine, interval).format(
        "parquet"
    )
    upsert_query = start_store_stream(
        pair_totals, output, build_changes, interval, "update"
    )
    return [upsert_query, reject_writer.start(quarantine)]


def start_novel_pairs(
    lines: DataFrame,
    output: str,
    caps: Caps = DEFAULT_CAPS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Incrementally maintain the ``novel`` table of pairs discovered from all lines so far."""

    def build_changes(edge_counts: DataFrame, store: TableStore) -> dict[str, Change]:
        return compute_table_changes(store, edge_counts, caps)

    edges = line_edges(lines).select("src", "dst")
    return [
        start_store_stream(
            edges, output, build_changes, interval, condense=merge_repeats
        )
    ]


def start_confirmations(
    lines: DataFrame,
    output: str,
    cap: int | None = DEFAULT_CAP,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each candidate pair to the ``alerts`` table when its first direct edge arrives.

    Lines must arrive in ``batch_no`` order, but micro-batch boundaries may fall anywhere. A late
    line from an earlier batch would invalidate alerts already emitted, so it fails the stream.
    """

    def build_changes(batch_df: DataFrame, store: TableStore) -> dict[str, Change]:
        if PROGRESS in store:
            _validate_batch_order(batch_df, store.read(PROGRESS).first()[0])
        first_batch = F.min("batch_no").alias("confirmed_batch")
        pairs = materialize(batch_df.groupBy(*pair_of("src", "dst")).agg(first_batch))
        existing_pairs = store.read(
            REPORTED, like=pairs, among=pairs.select(*PAIR_COLUMNS)
        )
        new_pairs = materialize(pairs.join(existing_pairs, PAIR_COLUMNS, "left_anti"))
        (latest,) = batch_df.agg(F.max("batch_no")).first()
        timelines = materialize(_build_timelines(batch_df, ["src", "dst"], new_pairs))
        log = _build_log_entries(
            timelines, lit(latest).cast(batch_df.schema["batch_no"].dataType)
        )
        steps = directed_steps(timelines)
        if STEP_LOG in store:
            history = store.read(
                STEP_LOG,
                among=distinct_nodes(
                    new_pairs.select(*PAIR_COLUMNS).toDF("src", "dst")
                ),
            )
            steps = steps.unionByName(
                _build_timelines(history, ["node", "neighbor", "forward"], new_pairs)
            )
        return {
            ALERTS: Append(
                _count_prior_walks(new_pairs, steps).filter(
                    within_cap("prior_weight", cap)
                )
            ),
            REPORTED: Append(new_pairs, index_by=PAIR_COLUMNS),
            STEP_LOG: Append(directed_steps(log), index_by=["node"]),
            PROGRESS: Replace(batch_df.agg(F.max("batch_no").alias("batch_no"))),
        }

    # Drop self-loops: a walk through one needs a direct edge, so it cannot precede confirmation.
    edges = line_edges(lines).filter("src != dst").select("batch_no", "src", "dst")
    merge_by_batch = partial(merge_repeats, by=["batch_no"])
    return [
        start_store_stream(
            edges, output, build_changes, interval, condense=merge_by_batch
        )
    ]


def _validate_batch_order(batch_df: DataFrame, last_processed: int | None) -> None:
    (min_batch,) = batch_df.agg(F.min("batch_no")).first()
    if last_processed is not None and min_batch < last_processed:
        raise ValueError(
            f"lines of batch {min_batch} arrived after batch {last_processed};"
            " stream the files in order into a new output"
        )


def _build_timelines(
    counts: DataFrame, key_cols: list[str], new_pairs: DataFrame
) -> DataFrame:
    """Group by ``key_cols`` and collect per-batch edge counts into a sorted ``timeline``."""
    # Collapse all batches before the earliest new pair into one entry to keep timelines short.
    baseline_batch = new_pairs.agg(F.min("confirmed_batch").cast("long") - 1).scalar()
    return (
        counts.withColumn("batch_no", greatest("batch_no", baseline_batch))
        .repartition(*key_cols)
        .groupBy(*key_cols, "batch_no")
        .agg(F.sum("edges").alias("edges"))
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(struct("batch_no", "edges"))).alias("timeline"))
    )


def _build_log_entries(timelines: DataFrame, latest: Column) -> DataFrame:
    """Return edge counts for the ``latest`` batch and for all earlier batches combined.

    The latest batch is kept separate because it may continue in the next micro-batch.
    """
    current = _sum_edges(
        F.filter("timeline", lambda entry: entry["batch_no"] == latest)
    )
    counts = [
        (try_subtract(latest, lit(1)), _sum_edges("timeline") - current),
        (latest, current),
    ]
    entries = [
        struct(batch.alias("batch_no"), edges.alias("edges")) for batch, edges in counts
    ]
    return timelines.select("src", "dst", inline(array(*entries))).filter("edges > 0")


def _count_prior_walks(new_pairs: DataFrame, steps: DataFrame) -> DataFrame:
    """Count each new pair's walks over ``steps`` from batches before its ``confirmed_batch``.

    A step's timeline may be split across rows, in which case their walk counts are summed.
    """

    def count_near_edges(probes: DataFrame) -> DataFrame:
        with_prior_edges = probes.filter("near_timeline[0].batch_no < confirmed_batch")
        return with_prior_edges.withColumn(
            "near_timeline", _count_edges_before("near_timeline")
        )

    paths = find_paths_between(new_pairs, steps, ["confirmed_batch"], count_near_edges)
    walks = col("near_timeline") * _count_edges_before("far_timeline")
    return paths.groupBy(*PAIR_COLUMNS, "confirmed_batch").agg(
        F.sum(walks).alias("prior_weight")
    )


def _count_edges_before(timeline: str) -> Column:
    return _sum_edges(
        F.filter(timeline, lambda entry: entry["batch_no"] < col("confirmed_batch"))
    )


def _sum_edges(timeline: Column | str) -> Column:
    return aggregate(
        timeline, lit(0).cast("long"), lambda acc, entry: acc + entry["edges"]
    )
