"""Text edge lists: one ``SRC DST`` line per edge, without a header."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkscout.operators.edges import (
    count_edges,
    line_edges,
    malformed_lines,
    split_lines,
)
from linkscout.sources.tables import write_table


@dataclass(frozen=True)
class EdgeList:
    """An edge list source and its policy for malformed lines (those with no space delimiter).

    Attributes:
        path: a UTF-8 text file or a directory of them, plain or gzipped.
        quarantine: path of a table overwritten on read with each malformed ``line``, its ``file``
            and an occurrence count (``lines``). If ``None``, malformed lines are just dropped.
        strict: fail on a malformed line instead, before any output is modified.
    """

    path: str
    quarantine: str | None = None
    strict: bool = False

    def edges(self, spark: SparkSession) -> DataFrame:
        """Return every well-formed ``line`` with its ``src`` and ``dst``."""
        lines = self._lines(spark)
        self._set_aside(
            malformed_lines(lines).selectExpr("line", "file", "1L AS lines")
        )
        return line_edges(lines.drop("file"))

    def edge_counts(self, spark: SparkSession) -> DataFrame:
        """Return edge counts, counting malformed lines in the same pass to avoid a second scan."""
        error_cols = [
            f"if(src IS NULL, {name}, NULL) AS {name}" for name in ("line", "file")
        ]
        lines = split_lines(self._lines(spark)).selectExpr("src", "dst", *error_cols)
        counts = count_edges(lines, by=["line", "file"])
        self._set_aside(
            counts.filter("src IS NULL").selectExpr("line", "file", "edges AS lines")
        )
        return counts.filter("src IS NOT NULL").drop("line", "file")

    def _lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.path).selectExpr(
            "value AS line", "_metadata.file_path AS file"
        )

    def _set_aside(self, malformed: DataFrame) -> None:
        if self.strict:
            first_row = malformed.first()
            if first_row is not None:
                raise ValueError(
                    f"malformed edge line {first_row.line!r} in {first_row.file}"
                )
        elif self.quarantine is not None:
            write_table(malformed, self.quarantine)
