"""Expressions for the unordered node pair that is the key of every relation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asc, col, concat, desc, greatest, least, lit, when

PAIR_COLUMNS = ["a_node", "b_node"]
WEIGHT = "_weight"

# Pairs that occur at least this many times are treated as noise and excluded from relations.
DEFAULT_CAP = 10_000


def pair_of(first: Column | str, second: Column | str) -> list[Column]:
    """Return the two endpoints in ascending order as ``a_node`` and ``b_node``.

    If one endpoint is null, the other is paired with itself. If both are null, so are both columns.
    """
    return [
        least(first, second).alias("a_node"),
        greatest(first, second).alias("b_node"),
    ]


def relation_id() -> Column:
    """Build a readable pair ID. Node IDs may contain underscores, so it is not a safe join key."""
    return concat("a_node", lit("_"), "b_node").alias("_rid")


def has_endpoint(entity: str) -> Column:
    """Check whether ``entity`` is either endpoint of the pair."""
    return (col("a_node") == entity) | (col("b_node") == entity)


def other_endpoint(entity: Column | str) -> Column:
    """Return the endpoint opposite ``entity``, or the entity itself for a self-pair."""
    return when(col("a_node") == entity, col("b_node")).otherwise(col("a_node"))


def within_cap(weight_col: str, cap: int | None = DEFAULT_CAP) -> Column:
    """Check whether a pair's weight is at least 1 and below ``cap``; ``None`` disables the cap."""
    return col(weight_col) >= 1 if cap is None else col(weight_col).between(1, cap - 1)


def weight_desc_order() -> list[Column]:
    """Return the sort order for ranking relations: weight descending, ties broken by pair."""
    return [desc(WEIGHT), asc("a_node"), asc("b_node")]
