"""Aggregate observations into relations: one row per unordered pair, with evidence and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkscout.functions.columns import named, sortable_columns, null_safe_anti_join
from linkscout.functions.pairs import (
    DEFAULT_CAP,
    PAIR_COLUMNS,
    WEIGHT,
    pair_of,
    within_cap,
)
from linkscout.operators.edges import node_ids
from linkscout.operators.evidence import (
    NEGATIVE_WITNESS_COL,
    NO_HOOKS,
    POSITIVE_WITNESS_COL,
    Hooks,
    empty_witness_array,
)
from linkscout.operators.ordering import top_k_per_group
from linkscout.scratch import materialize

# Functions supported in ``_<function>_<attribute>`` names; ``_weight`` counts the observations.
AGGREGATE_FUNCTIONS = {
    "sum": F.sum,
    "avg": avg,
    "count": count,
    "min": F.min,
    "max": F.max,
}


def get_public_attributes(df: DataFrame, source: str, target: str) -> list[str]:
    """Return the columns that are neither endpoints nor internal (prefixed with an underscore)."""
    attributes = [
        name
        for name in df.columns
        if name not in (source, target) and not name.startswith("_")
    ]
    if set(attributes) & set(PAIR_COLUMNS):
        raise ValueError(
            f"{PAIR_COLUMNS} name the ends of a relation and cannot be attributes"
        )
    return attributes


def canonical_pair(df: DataFrame, source: str, target: str) -> list[Column]:
    """Return ``a_node`` and ``b_node`` in canonical order, regardless of edge direction."""
    return pair_of(*node_ids(df, source, target))


def canonicalize(df: DataFrame, source: str, target: str) -> DataFrame:
    """Select the canonical pair and public attributes of each observation."""
    attributes = get_public_attributes(df, source, target)
    return df.select(*canonical_pair(df, source, target), *map(named, attributes))


def parse_named_aggregate(name: str, attributes: Sequence[str]) -> Column:
    """Parse an output name such as ``_weight`` or ``_sum_cost`` into an aggregate expression."""
    if name == WEIGHT:
        return count("*").alias(name)
    function, _, attribute = name[1:].partition("_")
    if not name.startswith("_") or function not in AGGREGATE_FUNCTIONS:
        choices = ", ".join(f"_{choice}_<attribute>" for choice in AGGREGATE_FUNCTIONS)
        raise ValueError(f"unknown aggregate {name!r}; choose from {WEIGHT}, {choices}")
    if attribute not in attributes:
        raise ValueError(
            f"unknown attribute in {name!r}; choose from {list(attributes)}"
        )
    return AGGREGATE_FUNCTIONS[function](named(attribute)).alias(name)


def build_relations(
    df: DataFrame,
    source: str,
    target: str,
    hooks: Hooks = NO_HOOKS,
    *,
    cap: int | None = DEFAULT_CAP,
    aggregates: Sequence[str] = (WEIGHT,),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Group the rows of any table into one relation per unordered pair of endpoints.

    Args:
        df: the observations; duplicate rows are counted separately.
        source: one endpoint column.
        target: the other endpoint column.
        hooks: produce the witnesses for the two sorted evidence arrays.
        cap: pairs with this many rows or more are dropped; ``None`` keeps all.
        aggregates: output column names, parsed by ``parse_named_aggregate``.
        first_by: sort columns (nulls last) that select the row supplying a relation's
            attributes. Ties are broken by the smallest attribute values.

    Returns:
        The pair, the two witness arrays, the public attributes and the aggregates.
    """
    hooks.require_bounded(cap)
    attributes = get_public_attributes(df, source, target)
    agg_exprs = [parse_named_aggregate(name, attributes) for name in aggregates]
    sort_keys = [
        key for name in first_by for key in (named(name).isNull(), named(name))
    ]
    observations = df.select(
        *canonical_pair(df, source, target),
        *map(named, attributes),
        struct(*sort_keys).alias("_order"),
    )
    if hooks.gives_evidence:
        observations = _drop_capped_pairs(observations, cap)
    observation_struct = struct(*PAIR_COLUMNS, *map(named, attributes))
    witness_cols = [
        (
            sort_array(collect_list(hook(observation_struct)))
            if hook
            else empty_witness_array()
        ).alias(name)
        for name, hook in hooks.witnesses.items()
    ]
    grouped = observations.groupBy(*PAIR_COLUMNS).agg(
        *witness_cols,
        _first_row(observations, attributes).alias("_first"),
        *agg_exprs,
        count("*").alias("_rows"),
    )
    return grouped.filter(within_cap("_rows", cap)).select(
        *PAIR_COLUMNS,
        POSITIVE_WITNESS_COL,
        NEGATIVE_WITNESS_COL,
        "_first.*",
        *map(named, aggregates),
    )


def build_relations_from_counts(
    counts: DataFrame,
    weight_col: str,
    hooks: Hooks = NO_HOOKS,
    cap: int | None = DEFAULT_CAP,
) -> DataFrame:
    """Build relations from pre-aggregated counts of observations that have no attributes."""
    relations = with_repeated_witnesses(counts, weight_col, hooks, cap)
    return relations.select(
        *PAIR_COLUMNS,
        POSITIVE_WITNESS_COL,
        NEGATIVE_WITNESS_COL,
        col(weight_col).alias(WEIGHT),
    )


def with_repeated_witnesses(
    counts: DataFrame, weight_col: str, hooks: Hooks, cap: int | None
) -> DataFrame:
    """Keep the pairs whose count is within the cap and add their witness arrays.

    All observations of a pair give a hook the same input, so it is evaluated once and its result
    repeated. This lets walks have witnesses without being enumerated.
    """
    hooks.require_bounded(cap)
    witness_cols = []
    for name, hook in hooks.witnesses.items():
        if hook is None:
            witness_cols.append(empty_witness_array().alias(name))
            continue
        witness = hook(struct(*PAIR_COLUMNS))
        repeat_count = when(witness.isNotNull(), col(weight_col).cast("int")).otherwise(
            0
        )
        witness_cols.append(array_repeat(witness, repeat_count).alias(name))
    return counts.filter(within_cap(weight_col, cap)).select("*", *witness_cols)


def sample_witnesses(
    df: DataFrame, source: str, target: str, hooks: Hooks, sample_size: int = 5
) -> DataFrame:
    """Return exact evidence counts and witness samples for every pair, without applying a cap.

    Each sample holds the ``sample_size`` witnesses with the smallest hashes. It is independent of
    row order, and uniform when witnesses are distinct, such as observation ids.
    """
    observations = canonicalize(df, source, target)
    observation_struct = struct(*map(named, observations.columns))
    witness_cols = [
        (hook(observation_struct) if hook else lit(None).cast("string")).alias(name)
        for name, hook in hooks.witnesses.items()
    ]
    observations = materialize(
        observations.select(*PAIR_COLUMNS, *witness_cols)
    ).select(
        struct(*PAIR_COLUMNS).alias("pair"), POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL
    )
    relations = observations.groupBy("pair").agg(
        count(POSITIVE_WITNESS_COL).alias("positives"),
        count(NEGATIVE_WITNESS_COL).alias("negatives"),
    )
    for witness_col, sample_col in (
        (POSITIVE_WITNESS_COL, "positive_sample"),
        (NEGATIVE_WITNESS_COL, "negative_sample"),
    ):
        witnesses = observations.filter(isnotnull(witness_col)).select(
            "pair", witness_col
        )
        sampled = top_k_per_group(
            witnesses,
            ["pair"],
            [xxhash64("pair", witness_col), witness_col],
            sample_size,
        )
        pair_samples = sampled.groupBy("pair").agg(
            sort_array(collect_list(witness_col)).alias(sample_col)
        )
        relations = relations.join(pair_samples, "pair", "left")
        relations = relations.withColumn(sample_col, coalesce(sample_col, array()))
    return relations.select("pair.*", *relations.columns[1:])


def _drop_capped_pairs(df: DataFrame, cap: int) -> DataFrame:
    """Drop pairs at or above the cap up front, so their witnesses are never collected."""
    capped_pairs = df.groupBy(*PAIR_COLUMNS).count().filter(col("count") >= cap)
    return null_safe_anti_join(df, materialize(capped_pairs), PAIR_COLUMNS)


def _first_row(df: DataFrame, attributes: Sequence[str]) -> Column:
    values = struct(*map(named, attributes))
    sortable = [name for name in sortable_columns(df) if name in attributes]
    if len(sortable) < len(attributes):
        return min_by(values, struct("_order", *map(named, sortable)))
    return F.min(struct("_order", values.alias("values")))["values"]
