"""Ranking operators that avoid sending an entire table or group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from linkscout.scratch import materialize

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_PARTITION_OFFSET_BITS = 33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    Spark also applies this kind of limit before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so each task shuffles at most ``k`` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def top_k_ranked(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows of the table, numbered from 1 in ``rank``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global ``rank`` following ``order_by``, which must be a total order.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions, so
    only one count per partition is collected. Sampling the range bounds reads ``df`` a second time.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _PARTITION_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    first_ranks = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    # Encode the list as JSON so the plan holds one literal instead of one expression per partition.
    first_rank = from_json(lit(str(list(first_ranks))), "array<bigint>")[partition_id]
    row_offset = col("_place").bitwiseAND((1 << _PARTITION_OFFSET_BITS) - 1)
    return indexed_df.withColumn("rank", first_rank + row_offset).drop("_place")


def shortlist_allowed_entries(
    node_queues: DataFrame, queue_entries: DataFrame, excluded_pairs: DataFrame, k: int
) -> DataFrame:
    """Return a shortlist that includes each node's first ``k`` non-excluded queue entries.

    Args:
        node_queues: each ``node`` and its assigned ``queue``.
        queue_entries: ``queue``, ``other`` and ``rank``, which is consecutive within each queue.
        excluded_pairs: the (``node``, ``other``) pairs to exclude.

    Each of the first ``k`` allowed entries is within ``k`` ranks of the queue's start or of an
    excluded entry. Checking only those keeps the cost linear however many nodes share a queue.
    """
    queue_offsets = materialize(
        queue_entries.groupBy("queue").agg((F.min("rank") - 1).alias("rank"))
    )
    excluded_ranks = materialize(
        excluded_pairs.join(node_queues, "node")
        .join(queue_entries, ["queue", "other"])
        .select("node", "queue", "rank")
    )
    next_ranks = explode(sequence(col("rank") + 1, col("rank") + k)).alias("rank")
    candidate_ranks = (
        node_queues.join(queue_offsets, "queue")
        .unionByName(excluded_ranks)
        .select("node", "queue", next_ranks)
    )
    return (
        candidate_ranks.subtract(excluded_ranks)
        .join(queue_entries, ["queue", "rank"])
        .drop("queue", "rank")
    )
