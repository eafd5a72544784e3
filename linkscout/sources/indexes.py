"""Indexed file layouts that let lookups skip irrelevant data, regardless of table size.

Each row gets an index value (``_point``): its epoch day for a date index, otherwise a hash of its
key. Days are partitioned by week, and hashes into enough buckets to keep each one small. Lookups
use partition pruning plus an index value filter served by Parquet statistics and Bloom filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, pmod, unix_date, xxhash64
from pyspark.sql.types import DateType

POINT, PART = "_point", "_part"

COMPRESSION = "zstd"

# Session config key and default for the target number of rows per bucket.
BUCKET_ROWS_SETTING = "spark.linkscout.bucketRows"
BUCKET_ROWS = 250_000

# Lookups with more keys than this filter by bucket only.
MAX_POINTS = 10_000

_FALSE_POSITIVES = 1e-6


@dataclass(frozen=True)
class Index:
    """Index metadata: the indexed ``columns`` and the most ``buckets`` used by any write."""

    columns: list[str]
    by_day: bool
    buckets: int = 1

    @classmethod
    def on(cls, df: DataFrame, columns: Sequence[str]) -> Index:
        """Create a date index for a single date column, or a hash index otherwise."""
        types = [df.schema[name].dataType for name in columns]
        return cls(list(columns), by_day=types == [DateType()])

    def write(self, df: DataFrame, path: str) -> Index:
        """Write ``df`` to a new directory and return the index updated to cover it.

        A hash index counts ``df`` before writing, so it should be cheap to recompute.
        """
        buckets, options = 1, {}
        if not self.by_day:
            count = df.count()
            bucket_rows = int(
                df.sparkSession.conf.get(BUCKET_ROWS_SETTING, str(BUCKET_ROWS))
            )
            buckets = 1 << (count // bucket_rows).bit_length()
            bloom = {
                "enabled": True,
                "expected.ndv": count // buckets + 1,
                "fpp": _FALSE_POSITIVES,
            }
            options = {
                f"parquet.bloom.filter.{key}#{POINT}": value
                for key, value in bloom.items()
            }
        index_value = self._point()
        part = (
            floor(index_value / 7)
            if self.by_day
            else buckets + pmod(index_value, buckets)
        )
        # Hashes do not compress, so recompute them after the shuffle to reduce shuffle size.
        indexed = (
            df.withColumn(PART, part)
            .hint("rebalance", PART)
            .withColumn(POINT, index_value)
        )
        writer = indexed.sortWithinPartitions(PART, POINT).write.options(**options)
        writer.partitionBy(PART).parquet(path, compression=COMPRESSION)
        return replace(self, buckets=max(self.buckets, buckets))

    def condition(self, lookup_keys: DataFrame) -> Column:
        """Build a predicate that keeps every row matching ``lookup_keys`` on the indexed columns.

        Only days, a bounded number of hashes, or bucket IDs are collected to the driver.
        """
        index_values = (
            lookup_keys.select(self._point().alias(POINT)).dropna().distinct()
        )
        if self.by_day:
            days = [day for (day,) in index_values.collect()]
            return _is_in(PART, {day // 7 for day in days}) & _is_in(POINT, days)
        hashes = [value for (value,) in index_values.take(MAX_POINTS + 1)]
        hash_filter = lit(True) if len(hashes) > MAX_POINTS else _is_in(POINT, hashes)
        if len(hashes) > MAX_POINTS:
            buckets = lookup_keys.select(pmod(self._point(), self.buckets)).distinct()
            hashes = [bucket for (bucket,) in buckets.collect()]
        bucket_counts = [1 << bits for bits in range(self.buckets.bit_length())]
        return (
            _is_in(PART, {n + value % n for value in hashes for n in bucket_counts})
            & hash_filter
        )

    def _point(self) -> Column:
        if self.by_day:
            return unix_date(*self.columns).cast("long")
        return xxhash64(*[col(name).cast("string") for name in self.columns])


def _is_in(column: str, values: Iterable[int]) -> Column:
    literals = ", ".join(f"{value}L" for value in values)
    return expr(f"{column} IN ({literals})" if literals else "false")
