"""CSV export format: headerless ``label,label,score`` records, with quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout.filesystem import require_replaceable

COLUMNS = ["a_label", "b_label", "score"]
SCHEMA = "a_label string, b_label string, score double"

# Spark would otherwise escape with backslashes and trim the labels.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str) -> None:
    """Overwrite the CSV directory at ``path`` with ``df``, preserving row order."""
    require_replaceable(df.sparkSession, path, "csv")
    df.select(*COLUMNS).write.mode("overwrite").csv(path, **CSV_OPTIONS)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export. Labels are never null, so empty fields become empty strings."""
    return spark.read.csv(path, schema=SCHEMA, multiLine=True, **CSV_OPTIONS).fillna("")
