"""Build edges and walks from ordered data, such as order lines or a patient's observations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from linkscout.functions.times import DAY, to_micros, micros_between, time_bucket
from linkscout.operators.edges import count_edges, explode_both_directions
from linkscout.operators.skew import Tiling
from linkscout.operators.walks import join_steps
from linkscout.scratch import materialize

MAX_TRAJECTORY_GAP = timedelta(days=90)


def count_consecutive_edges(
    df: DataFrame, sequence_col: str, position_col: str, item_col: str
) -> DataFrame:
    """Count edges from each item in a sequence to every item at the next position.

    The item type is preserved, so integer ids stay cheap to join and group.
    """

    def build_join_sides(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (
            counts.selectExpr(
                "sequence", "position + 1L AS step", "item AS src", "count AS before"
            ),
            counts.selectExpr(
                "sequence", "position + 0L AS step", "item AS dst", "count AS after"
            ),
        )

    entries = (
        df.select(sequence_col, position_col, item_col)
        .toDF("sequence", "position", "item")
        .dropna()
    )
    entry_counts = entries.selectExpr("*", "1L AS count")
    tiling = Tiling.gauge(*build_join_sides(entry_counts), on=["sequence", "step"])
    if tiling.hot_keys is not None:
        # Pre-aggregating duplicates costs a shuffle, which only pays off when there are hot keys.
        entry_counts = entries.groupBy(*entries.columns).count()
    edges = tiling.join(*build_join_sides(entry_counts)).groupBy("src", "dst")
    return materialize(edges.agg(expr("sum(before * after) AS edges")))


def build_temporal_walks(
    first_edges: DataFrame, second_edges: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Extend each edge with the same patient's strictly later edges within ``max_gap``.

    Both inputs have ``patient_id``, ``observed_at``, ``src`` and ``dst``. Returns the output of
    ``join_steps`` plus the ``gap`` in microseconds. Time buckets are part of the join key to avoid
    a full self-join of a long patient history.
    """
    bucket = time_bucket("observed_at", max_gap)
    joined = join_steps(
        first_edges.withColumn("slot", explode(array(bucket, bucket + 1))),
        second_edges.withColumn("slot", bucket),
        by=["patient_id", "slot"],
    )
    walks = joined.withColumn(
        "gap", micros_between("first_observed_at", "second_observed_at")
    )
    return walks.filter(col("gap").between(1, to_micros(max_gap))).drop("slot")


def find_unrecorded_trajectories(
    observations: DataFrame, max_gap: timedelta = MAX_TRAJECTORY_GAP
) -> DataFrame:
    """Find two-hop patient trajectories whose endpoints have no direct edge in either direction."""
    edge_counts = count_edges(observations, by=["patient_id", "observed_at"])
    non_null_edges = edge_counts.dropna()
    per_patient = (
        build_temporal_walks(non_null_edges, non_null_edges, max_gap)
        .filter("src != dst")
        .selectExpr(
            "src", "dst", "patient_id", "first_edges * second_edges AS walks", "gap"
        )
        .groupBy("src", "dst", "patient_id")
        .agg(F.sum("walks").alias("walks"), expr("sum(walks * double(gap)) AS elapsed"))
    )
    trajectories = per_patient.groupBy("src", "dst").agg(
        F.sum("walks").alias("trajectories"),
        count("*").alias("patients"),
        (F.sum("elapsed") / F.sum("walks") / to_micros(DAY)).alias("mean_days"),
    )
    direct_edges = edge_counts.select(
        explode_both_directions("src", "dst", names=("src", "dst"))
    ).distinct()
    return trajectories.join(direct_edges, ["src", "dst"], "left_anti")
