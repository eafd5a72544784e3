"""Prefilter the name dictionary to candidate matches for a micro-batch of search requests."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, monotonically_increasing_id

from linkscout.operators.matching import (
    prefix_anchor,
    explode_name_anchors,
    normalize_names,
)
from linkscout.scratch import materialize, new_scratch_path
from linkscout.sources.store import Replace, TableStore


class NameIndex:
    """An inverted index from anchors to the names containing them, built once per stream.

    Building it costs more than a full dictionary scan, so it is deferred to the second micro-batch.
    """

    def __init__(self, names: DataFrame):
        self._names = names
        self._batches = 0

    def candidates(self, requests: DataFrame) -> DataFrame:
        """Return a superset of the names containing any request's ``content``, with their codes."""
        self._batches += 1
        if self._batches == 1:
            return self._names
        anchors = requests.select(prefix_anchor(lower("content").cast("binary")))
        matches = self._store.read("anchors", among=materialize(anchors.distinct()))
        return self._store.read(
            "names", among=materialize(matches.select("name_id").distinct())
        )

    @cached_property
    def _store(self) -> TableStore:
        name_id = monotonically_increasing_id().alias("name_id")
        names = materialize(normalize_names(self._names).select("*", name_id))
        anchors = materialize(
            explode_name_anchors(names).select("anchor", "name_id").distinct()
        )
        store = TableStore(
            names.sparkSession, new_scratch_path(names.sparkSession, "name-index")
        )
        store.commit(
            {
                "names": Replace(names, index_by=["name_id"]),
                "anchors": Replace(anchors, index_by=["anchor"]),
            }
        )
        return store
