"""Skew joins that balance tasks by output size rather than input size.

Adaptive query execution (AQE) splits a join by input bytes, which is enough for a lookup in a
materialized table. It is not enough for a many-to-many join: a key with 100,000 rows on each side
is a few megabytes of input and ten billion rows of output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from linkscout.scratch import materialize

# Session config key and default for the target number of join output rows per task.
TILE_ROWS_CONF_KEY = "spark.linkscout.tileRows"
DEFAULT_TILE_ROWS = 1_000_000

MAX_PARTITIONS = 100_000
MAX_BROADCAST_ROWS = 500_000

# Below this limit, hot keys are collected and inlined in the plan; otherwise they are materialized.
_MAX_COLLECTED_KEYS = 10_000

# Expected number of sampled rows per side of a square tile when estimating key sizes.
_SAMPLES_PER_BUCKET = 30


def tile_rows(df: DataFrame) -> int:
    """Return the per-task row limit for a single key, as configured in the session of ``df``."""
    return int(df.sparkSession.conf.get(TILE_ROWS_CONF_KEY, str(DEFAULT_TILE_ROWS)))


def get_hub_degree_threshold(df: DataFrame) -> int:
    """Return the degree above which a node's neighbour pairs exceed the per-task row limit."""
    return math.isqrt(tile_rows(df))


def estimate_task_count(df: DataFrame, total_rows: float) -> int:
    """Return a task count that uses every core and targets about ``tile_rows`` rows per task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, min(math.ceil(total_rows / tile_rows(df)), MAX_PARTITIONS))


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count that AQE will not coalesce."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if it is small enough, otherwise a sort-merge join.

    Without a hint, Spark might broadcast the other side because it does not account for fan-out.
    """
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the exact inner equi-join, splitting each hot key's output into bounded-size tiles.

    The join keys are scanned once up front, so both inputs should be cheap to read again.
    """
    return Tiling.gauge(left, right, on).join(left, right)


@dataclass(frozen=True)
class Tiling:
    """A plan that distributes a join's ``work`` (in rows) over ``tasks`` and salts ``hot_keys``.

    Each side of a hot key is hashed into salt buckets (bands). Every combination of a left and a
    right bucket forms one tile, so each pair of rows is joined exactly once regardless of the
    bucket counts. Rows with other keys are not replicated.
    """

    keys: list[str]
    work: float
    tasks: int
    hot_keys: DataFrame | None = None
    hot_key_count: int = 0

    @classmethod
    def gauge(cls, left: DataFrame, right: DataFrame, on: Sequence[str]) -> Tiling:
        """Plan a join from estimated key sizes, which affect load balance but never the result."""
        keys, max_rows = list(on), tile_rows(left)
        key_sizes = _estimate_key_sizes(
            left, right, keys, max(1, math.sqrt(max_rows) / _SAMPLES_PER_BUCKET)
        )
        hot_key = struct(
            *keys,
            "_work",
            _bands("_left_rows", "_right_rows", max_rows).alias("_left_bands"),
            _bands("_right_rows", "_left_rows", max_rows).alias("_right_bands"),
        )
        is_hot = col("_left_rows") * col("_right_rows") > max_rows
        # Aggregate to one row per hot key, plus one row for all remaining keys.
        loads = key_sizes.groupBy(when(is_hot, hot_key).alias("hot")).agg(
            expr("sum(_work) work")
        )
        loads = loads.select("hot.*", "work")
        collected = loads.limit(_MAX_COLLECTED_KEYS).toArrow()
        if len(collected) < _MAX_COLLECTED_KEYS:
            work = sum(collected["work"].to_pylist())
            hot_count = len(collected["_work"].drop_null())
            loads = (
                left.sparkSession.createDataFrame(collected, loads.schema)
                if hot_count
                else None
            )
        else:
            loads = materialize(loads)
            work, hot_count = loads.selectExpr("sum(work)", "count(_work)").first()
        hot_keys = loads.filter("_work IS NOT NULL").drop("work") if hot_count else None
        return cls(keys, work, estimate_task_count(left, work), hot_keys, hot_count)

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join ``left`` and ``right`` using this plan."""
        keys = self.keys
        if self.hot_keys is not None:
            left = self._deal(left, own="_left", other="_right")
            right = self._deal(right, own="_right", other="_left")
            keys = [*keys, "_left_band", "_right_band"]
        left, right = (side.repartition(self.tasks, *keys) for side in (left, right))
        return left.join(right.hint("merge"), keys).drop("_left_band", "_right_band")

    def _deal(self, df: DataFrame, own: str, other: str) -> DataFrame:
        """Assign each row a salt bucket and replicate it for every bucket of the other side."""
        own_buckets = coalesce(f"{own}_bands", lit(1))
        other_buckets = coalesce(f"{other}_bands", lit(1))
        hot_keys = with_join_hint(self.hot_keys, self.hot_key_count)
        return df.join(hot_keys, self.keys, "left").select(
            *df.columns,
            (pmod(xxhash64(*df.columns), own_buckets) + 1).alias(f"{own}_band"),
            explode(sequence(lit(1), other_buckets)).alias(f"{other}_band"),
        )


def _estimate_key_sizes(
    left: DataFrame, right: DataFrame, keys: list[str], sample_weight: float
) -> DataFrame:
    """Estimate each key's row count per side (biased high) and ``_work``: rows read and written."""

    def sample_keys(df: DataFrame, weight_col: str, seed: int) -> DataFrame:
        weighted_keys = df.selectExpr(*keys, f"double({sample_weight}) AS {weight_col}")
        return weighted_keys.sample(fraction=1 / sample_weight, seed=seed)

    samples = sample_keys(left, "_left", 1).unionByName(
        sample_keys(right, "_right", 2**32), allowMissingColumns=True
    )
    return (
        samples.dropna(subset=keys)
        .groupBy(*keys)
        .agg(expr("nvl(sum(_left), 0) AS _left"), expr("nvl(sum(_right), 0) AS _right"))
        .selectExpr(
            *keys,
            f"greatest(_left, {sample_weight}) AS _left_rows",
            f"greatest(_right, {sample_weight}) AS _right_rows",
            "_left * _right + _left + _right AS _work",
        )
    )


def _bands(own_count_col: str, other_count_col: str, max_rows: int) -> Column:
    """Return one side's salt bucket count. Tiles are square unless the other side is small."""
    rows_per_bucket = greatest(
        lit(math.sqrt(max_rows)), max_rows / col(other_count_col)
    )
    return ceil(col(own_count_col) / rows_per_bucket)
