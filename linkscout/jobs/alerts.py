"""Alerts for users whose search results changed after a delivery. No email is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, pair_of, within_cap
from linkscout.operators.discovery import DEFAULT_CAPS, Caps
from linkscout.operators.search import resolve_entities
from linkscout.operators.top_discoveries import strongest_links
from linkscout.operators.walks import sum_by_pair
from linkscout.scratch import materialize, scratch_scope
from linkscout.sources.store import Append, TableStore

OUTBOX = "outbox"


@scratch_scope()
def alert_searchers(
    store: TableStore,
    requests: DataFrame,
    names: DataFrame,
    old_counts: DataFrame,
    new_counts: DataFrame,
    delivery: str,
    caps: Caps = DEFAULT_CAPS,
) -> bool:
    """Append the top-link changes for each recipient's searched entities to ``outbox``.

    ``old_counts`` and ``new_counts`` are the edge counts before and after ``delivery``.
    Return ``False`` if the delivery was already applied.
    """
    if store.has_applied(delivery):
        return False
    normalized = requests.selectExpr("lower(trim(recipient)) AS recipient", "content")
    resolved = resolve_entities(normalized.filter("recipient != ''"), names).filter(
        "code IS NOT NULL"
    )
    subscriptions = materialize(resolved.select("recipient", "code").distinct())
    entities = materialize(subscriptions.selectExpr("code AS entity").distinct())
    changes = materialize(diff_top_links(entities, old_counts, new_counts, caps))
    alerts = subscriptions.join(changes.withColumnRenamed("entity", "code"), "code")
    columns = ["recipient", "code", "other", "change", "rank", WEIGHT]
    store.commit({OUTBOX: Append(alerts.select(*columns))}, delivery)
    return True


def diff_top_links(
    entities: DataFrame,
    old_counts: DataFrame,
    new_counts: DataFrame,
    caps: Caps = DEFAULT_CAPS,
) -> DataFrame:
    """Return the links that are among an entity's top links in only one of two graph snapshots.

    ``change`` is ``entered`` for added links. For removed links it is ``confirmed`` if direct
    edges now make the pair a known relation, and ``dropped`` otherwise.
    """
    old_links, new_links = (
        materialize(strongest_links(counts, caps=caps, entities=entities))
        for counts in (old_counts, new_counts)
    )
    join_keys = ["entity", "other"]
    added = new_links.join(old_links, join_keys, "left_anti").withColumn(
        "change", lit("entered")
    )
    removed = old_links.join(new_links, join_keys, "left_anti").select(
        "*", *pair_of(*join_keys)
    )
    reason = when(within_cap("edges", caps.known), "confirmed").otherwise("dropped")
    removed_with_counts = removed.join(
        sum_by_pair(new_counts, "edges"), PAIR_COLUMNS, "left"
    )
    return added.union(
        removed_with_counts.withColumn("change", reason).select(added.columns)
    )
