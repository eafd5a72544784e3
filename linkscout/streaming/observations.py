"""Streaming queries over clinical observations, deduplicated by ``obs_id``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from linkscout.functions.columns import null_safe_anti_join
from linkscout.functions.pairs import (
    DEFAULT_CAP,
    PAIR_COLUMNS,
    WEIGHT,
    pair_of,
    within_cap,
)
from linkscout.functions.times import to_micros, micros_between, utc_day, utc_week_start
from linkscout.operators.sequences import build_temporal_walks
from linkscout.scratch import materialize
from linkscout.sources.store import Append, Change, TableStore, Upsert
from linkscout.streaming.runner import start_store_stream

VERDICTS = "verdicts"
WEEKS = "weeks"
QUARANTINE = "set_aside"
WALKS = "walks"
STEPS = "steps"
SEEN = "seen"

MAX_DELAY = timedelta(hours=168)
MAX_WALK_GAP = timedelta(hours=720)


def start_verdicts(
    observations: DataFrame,
    output: str,
    cap: int | None = DEFAULT_CAP,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the ``verdicts`` table, accepting pairs confirmed more often than ruled out.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every ID. Use the
    RocksDB state store on a cluster.
    """
    pair_cols = pair_of("first_code", "second_code")
    pair_counts = (
        observations.select("obs_id", *pair_cols, "finding", "observed_at")
        .dropDuplicates(["obs_id"])
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").alias(WEIGHT),
            count_if(col("finding") == "confirmed").alias("positives"),
            count_if(col("finding") == "ruled_out").alias("negatives"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )

    def upsert_verdicts(batch_df: DataFrame, store: TableStore) -> dict[str, Change]:
        *leading_cols, last_col = batch_df.columns
        verdicts = batch_df.selectExpr(
            *leading_cols, "positives > negatives AS accepted", last_col
        )
        return {VERDICTS: Upsert(verdicts, PAIR_COLUMNS, ~within_cap(WEIGHT, cap))}

    return [
        start_store_stream(pair_counts, output, upsert_verdicts, interval, "update")
    ]


def start_weekly_relations(
    observations: DataFrame,
    output: str,
    max_delay: timedelta = MAX_DELAY,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Aggregate relations by event-time week into the ``weeks`` table.

    Late and incomplete rows are quarantined in ``set_aside``. Each ``obs_id`` is counted or
    quarantined exactly once, regardless of file arrival order. Duplicates share a ``received_at``,
    so deduplication only needs the IDs stored for that day.
    """
    key_cols = ["week_start", *PAIR_COLUMNS]

    def upsert_weekly_totals(
        batch_df: DataFrame, store: TableStore
    ) -> dict[str, Change]:
        id_cols = ["obs_id", utc_day("received_at").alias("received_on")]
        if SEEN in store:
            seen_ids = store.read(SEEN, among=batch_df.select(*id_cols))
            batch_df = materialize(null_safe_anti_join(batch_df, seen_ids, ["obs_id"]))
        valid_df = batch_df.filter("reason IS NULL").select(
            utc_week_start("observed_at").alias("week_start"),
            *pair_of("first_code", "second_code"),
            expr(f"1L AS {WEIGHT}"),
            col("cost").alias("_sum_cost"),
        )
        totals = _sum_weight_and_cost(valid_df, key_cols)
        if WEEKS in store:
            totals = materialize(totals)
            (first_week,) = totals.agg(F.min("week_start")).first()
            stored_totals = store.read(WEEKS, among=totals.select(*key_cols))
            recent_totals = stored_totals.filter(col("week_start") >= lit(first_week))
            totals = _sum_weight_and_cost(totals.unionByName(recent_totals), key_cols)
        return {
            WEEKS: Upsert(
                totals.hint("rebalance", "week_start"),
                key_cols,
                partition_by=["week_start"],
            ),
            QUARANTINE: Append(batch_df.filter("reason IS NOT NULL")),
            SEEN: Append(batch_df.select(*id_cols), index_by=["received_on"]),
        }

    flagged_df = observations.withColumn("reason", _rejection_reason(max_delay))
    return [
        start_store_stream(
            flagged_df,
            output,
            upsert_weekly_totals,
            interval,
            condense=lambda df: df.distinct(),
        )
    ]


def start_patient_walks(
    observations: DataFrame,
    output: str,
    max_gap: timedelta = MAX_WALK_GAP,
    max_delay: timedelta = MAX_DELAY,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each patient's two-step walks to the ``walks`` table once both steps have arrived.

    Each micro-batch is joined only with stored steps for the same patients, looking back at most
    ``max_gap`` from its earliest observation.
    """

    def append_walks(batch_df: DataFrame, store: TableStore) -> dict[str, Change]:
        cutoff_micros = F.min(unix_micros("observed_at")) - to_micros(max_gap)
        cutoff = timestamp_micros(
            lit(batch_df.agg(cutoff_micros).first()[0]).cast("long")
        )
        patient_ids = materialize(batch_df.select("patient_id").distinct())
        stored_steps = store.read(STEPS, like=batch_df, among=patient_ids)
        recent_steps = stored_steps.filter(col("observed_at") >= cutoff)
        new_steps = materialize(batch_df.join(recent_steps, "obs_id", "left_anti"))
        walks = build_temporal_walks(
            new_steps, new_steps.unionByName(recent_steps), max_gap
        )
        if STEPS in store:
            walks = walks.unionByName(
                build_temporal_walks(recent_steps, new_steps, max_gap)
            )
        output_df = walks.selectExpr(
            "first_obs_id",
            "second_obs_id",
            "patient_id",
            "src AS from_code",
            "middle AS middle_code",
            "dst AS to_code",
        )
        return {WALKS: Append(output_df), STEPS: Append(new_steps)}

    steps = observations.filter(
        _rejection_reason(max_delay).isNull() & isnotnull("patient_id")
    ).selectExpr(
        "obs_id", "patient_id", "observed_at", "first_code AS src", "second_code AS dst"
    )
    return [
        start_store_stream(
            steps, output, append_walks, interval, condense=lambda df: df.distinct()
        )
    ]


def _rejection_reason(max_delay: timedelta) -> Column:
    """Return the rejection reason (``incomplete`` or ``late``), or null for a valid observation."""
    is_incomplete = expr(
        "first_code IS NULL OR second_code IS NULL OR observed_at IS NULL"
    )
    is_late = micros_between("observed_at", "received_at") > to_micros(max_delay)
    return when(is_incomplete, "incomplete").when(is_late, "late")


def _sum_weight_and_cost(df: DataFrame, key_cols: list[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        F.sum(WEIGHT).alias(WEIGHT),
        F.sum("_sum_cost").cast("decimal(20,2)").alias("_sum_cost"),
    )
