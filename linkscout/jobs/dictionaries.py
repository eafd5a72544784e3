"""Jobs that load JSON dictionaries and keep them up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lower, struct

from linkscout.functions.json_objects import as_text
from linkscout.operators.ordering import top_k_per_group
from linkscout.scratch import materialize, scratch_scope
from linkscout.sources.dictionaries import ENTRY_READERS, parse_files, read_json_files
from linkscout.sources.store import Replace, TableStore, Upsert
from linkscout.sources.tables import write_table

LABELS = "labels"
LAST_REVISIONS = "last_revisions"
QUARANTINE = "quarantine"


@scratch_scope()
def load_dictionary_files(
    spark: SparkSession, path: str, kind: str, output: str, quarantine: str
) -> DataFrame:
    """Write the entries of valid files under ``path``, and list invalid files in ``quarantine``.

    ``kind`` is ``names``, ``labels`` or ``descriptions``. Each file is processed independently.
    """
    entries, rejected = read_json_files(spark, path)
    write_table(rejected, quarantine)
    return write_table(ENTRY_READERS[kind](entries), output)


def initialize_labels(store: TableStore, labels: DataFrame) -> None:
    """Create the store's ``labels`` table from a dictionary if it does not exist."""
    if LABELS not in store:
        initial_labels = labels.selectExpr(
            "code", "lower(label) AS label", "bigint(NULL) AS file_id"
        )
        store.commit({LABELS: Replace(initial_labels)})


@scratch_scope()
def revise_labels(store: TableStore, files: DataFrame) -> DataFrame:
    """Apply revision files (``file_id``, ``published_at``, ``body``) to the stored labels.

    A string upserts a code's label and null deletes the code. The store tracks the latest revision
    of every code, including deletions, so late, duplicate and out-of-order files are safe.
    """
    entries, rejected = parse_files(files.select("file_id", "published_at", "body"))
    label = as_text(col("value"))
    revisions = entries.filter(label.isNotNull() | isnull("value")).select(
        col("key").alias("code"),
        lower(label).alias("label"),
        struct("published_at", "file_id").alias("revision"),
    )
    latest = top_k_per_group(revisions, ["code"], [desc("revision")], 1)
    stored = store.read(LAST_REVISIONS, like=latest.select("code", "revision"))
    joined = latest.join(stored.toDF("code", "stored"), "code", "left")
    updates = materialize(joined.filter("stored IS NULL OR revision > stored"))
    store.commit(
        {
            LABELS: Upsert(
                updates.select("code", "label", "revision.file_id"),
                ["code"],
                isnull("label"),
            ),
            LAST_REVISIONS: Upsert(updates.select("code", "revision"), ["code"]),
            QUARANTINE: Upsert(rejected.distinct(), ["file_id"]),
        }
    )
    return store.read(LABELS)
