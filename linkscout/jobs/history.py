"""Backfill of point-in-time discovery results for each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkscout.operators.discovery import DEFAULT_CAPS, Caps
from linkscout.operators.edges import count_edges, split_lines
from linkscout.operators.evaluation import discovery_history
from linkscout.scratch import scratch_scope
from linkscout.sources.store import Append, TableStore

HISTORY = "history"


@scratch_scope()
def backfill_history(
    lines: DataFrame, output: str, caps: Caps = DEFAULT_CAPS, batches_per_pass: int = 12
) -> DataFrame:
    """Backfill the store's ``history`` with a row for each missing ``batch_no`` in ``lines``.

    Each pass over the graph covers several batches and is committed separately, so an interrupted
    run keeps its progress.
    """
    store = TableStore(lines.sparkSession, output)
    counts = count_edges(split_lines(lines), by=["batch_no"])
    batches = counts.select("batch_no").distinct()
    missing = batches.join(store.read(HISTORY, like=batches), "batch_no", "left_anti")
    pending = sorted(batch for (batch,) in missing.collect())
    for start in range(0, len(pending), batches_per_pass):
        history = discovery_history(
            counts.dropna(), pending[start : start + batches_per_pass], caps
        )
        store.commit({HISTORY: Append(history)})
    if HISTORY not in store:
        store.commit({HISTORY: Append(discovery_history(counts, [0], caps).limit(0))})
    return store.read(HISTORY)
