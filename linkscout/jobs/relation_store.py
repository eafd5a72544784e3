"""Incremental merge of observation deliveries into a stored relation table.

The store holds ``relations``, ``capped`` (tombstones for pairs deleted on reaching the cap, so
their counts do not restart from zero), and ``actions`` (the latest delivery's merge actions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, sort_array, when

from linkscout.functions.columns import coalesce_zero
from linkscout.functions.lists import items
from linkscout.functions.pairs import DEFAULT_CAP, PAIR_COLUMNS, WEIGHT
from linkscout.operators.evidence import (
    NEGATIVE_WITNESS_COL,
    POSITIVE_WITNESS_COL,
    Hooks,
)
from linkscout.operators.relations import build_relations, canonical_pair
from linkscout.scratch import materialize, scratch_scope
from linkscout.sources.store import Append, Replace, TableStore, Upsert

RELATIONS = "relations"
CAPPED = "capped"
ACTIONS = "actions"


def initialize_relations(
    store: TableStore, relations: DataFrame, cap: int = DEFAULT_CAP
) -> None:
    """Create the store's ``relations``, with normalized witness lists, if it does not exist."""
    store.require_setting("cap", cap)
    if RELATIONS in store:
        return
    normalized = relations.withColumns(
        {
            column: sort_array(items(column))
            for column in (POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL)
        }
    )
    is_capped = col(WEIGHT) >= cap
    store.commit(
        {
            RELATIONS: Replace(normalized.filter(~is_capped)),
            CAPPED: Append(normalized.filter(is_capped).select(*PAIR_COLUMNS)),
        }
    )


@scratch_scope()
def merge_observations(
    store: TableStore,
    observations: DataFrame,
    source: str,
    target: str,
    hooks: Hooks,
    delivery: str,
    cap: int = DEFAULT_CAP,
) -> bool:
    """Merge a delivery's weights and evidence. Return ``False`` if it was already applied.

    Observations with a null endpoint are ignored. Other stored columns are preserved for existing
    pairs and are null for new pairs.
    """
    store.require_setting("cap", cap)
    if store.has_applied(delivery):
        return False
    valid = materialize(observations.dropna(subset=[source, target]))
    counts = materialize(valid.groupBy(*canonical_pair(valid, source, target)).count())
    evidence = build_relations(valid, source, target, hooks, cap=cap).select(
        *PAIR_COLUMNS,
        *[
            col(column).alias(f"_new{column}")
            for column in (POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL)
        ],
    )
    stored = store.read(RELATIONS, among=counts.select(*PAIR_COLUMNS))
    merged_witnesses = {
        column: sort_array(concat(items(column), items(f"_new{column}")))
        for column in (POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL)
    }
    merged = materialize(
        counts.toDF(*PAIR_COLUMNS, "_observed")
        .join(store.read(CAPPED), PAIR_COLUMNS, "left_anti")
        .join(evidence, PAIR_COLUMNS, "left")
        .join(stored, PAIR_COLUMNS, "left")
        .withColumn("_action", when(isnull(WEIGHT), "inserted").otherwise("updated"))
        .withColumns(
            {**merged_witnesses, WEIGHT: coalesce_zero(WEIGHT) + col("_observed")}
        )
        .select(*stored.columns, "_action")
    )
    is_capped = col(WEIGHT) >= cap
    action = when(is_capped, "deleted").otherwise(col("_action")).alias("action")
    changes = {
        RELATIONS: Upsert(merged.drop("_action"), PAIR_COLUMNS, is_capped),
        CAPPED: Append(merged.filter(is_capped).select(*PAIR_COLUMNS)),
        ACTIONS: Replace(merged.select(*PAIR_COLUMNS, action)),
    }
    store.commit(changes, delivery)
    return True


def relations_with_actions(store: TableStore) -> DataFrame:
    """Return relations with the latest delivery's action: ``inserted``, ``updated`` or ``kept``."""
    return (
        store.read(RELATIONS)
        .join(store.read(ACTIONS), PAIR_COLUMNS, "left")
        .fillna("kept", ["action"])
    )
