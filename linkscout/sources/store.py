"""A Parquet table store with atomic multi-table commits, applied exactly once per input batch.

Each change is written to a new directory, then a small commit file records the directories that
make up each table. A run that fails before committing leaves the previous snapshot readable.
Upserts are merge-on-read: only changed rows are written, and readers take each key's latest row.

To index a table for lookups, pass the lookup columns as ``index_by`` in its changes.

The store never deletes files and supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from linkscout import filesystem
from linkscout.functions.columns import named, null_safe_anti_join
from linkscout.operators.ordering import top_k_per_group
from linkscout.sources.indexes import COMPRESSION, PART, POINT, Index

# Once a table spans this many directories, its next change compacts the newer ones first.
MAX_FOLDERS = 32


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    index_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table that has no key."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    index_by: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Insert or update ``rows``, one per ``key``, and delete the keys where ``delete`` is true."""

    rows: DataFrame
    key: Sequence[str]
    delete: Column | None = None
    partition_by: Sequence[str] = ()
    index_by: Sequence[str] = ()


Change = Replace | Append | Upsert


@dataclass(frozen=True)
class _Table:
    schema: dict
    key: list[str]
    folders: list[str]
    index: dict | None = None


class TableStore:
    """The tables under ``path``, as of the last commit this instance loaded or wrote."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = self._latest_version()
        commit = {"applied": {}, "settings": {}, "tables": {}}
        if self.version:
            commit = json.loads(
                filesystem.read_text(spark, self._commit_file(self.version))
            )
        self._applied: dict[str, int] = commit["applied"]
        self._settings: dict[str, object] = commit["settings"]
        self._tables = {
            name: _Table(**table) for name, table in commit["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether batch ``batch_id`` of ``source`` has already been committed."""
        return self._applied.get(source, -1) >= batch_id

    def require_setting(self, name: str, value: object) -> None:
        """Record a JSON setting the tables depend on; raise if it differs from the stored value."""
        stored = self._settings.setdefault(name, value)
        if stored != value:
            raise ValueError(f"{self.path} was built with {name} {stored}, not {value}")

    def read(
        self, name: str, like: DataFrame | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read table ``name``; before its first commit, return no rows with the schema of ``like``.

        ``among`` filters by a semi join on its columns, which must be part of the key if there is
        one. It is applied at scan time, so a small update does not shuffle a large table. If it
        includes the indexed columns, files holding only other keys are skipped as well.
        """
        if name not in self._tables:
            if like is None:
                raise KeyError(f"no table {name!r} is committed under {self.path}")
            return like.limit(0)
        table = self._tables[name]
        df = self._merged(name, table, table.folders, among).filter(
            "_deleted IS NOT TRUE"
        )
        return df.drop("_version", "_deleted")

    def versions(self, name: str) -> DataFrame:
        """Scan all stored row versions without merging, including ``_version`` and ``_deleted``."""
        table = self._tables[name]
        return self._merged(name, replace(table, key=[]), table.folders)

    def folders_in_use(self) -> list[str]:
        """Return the current snapshot's directories; a retention job may delete older ones."""
        tables = self._tables.values()
        return [f"{self.path}/{folder}" for table in tables for folder in table.folders]

    def commit(
        self,
        changes: Mapping[str, Change],
        source: str | None = None,
        batch_id: int = 0,
    ) -> None:
        """Apply ``changes`` atomically and record ``source`` for ``has_applied``."""
        updated_tables = {
            name: self._apply(name, change) for name, change in changes.items()
        }
        tables = self._tables | updated_tables
        applied = (
            self._applied if source is None else self._applied | {source: batch_id}
        )
        manifest = {name: asdict(table) for name, table in tables.items()}
        commit = {"applied": applied, "settings": self._settings, "tables": manifest}
        filesystem.create_text(
            self.spark, self._commit_file(self.version + 1), json.dumps(commit)
        )
        self.version, self._tables, self._applied = self.version + 1, tables, applied

    def _apply(self, name: str, change: Change) -> _Table:
        index = Index.on(change.rows, change.index_by) if change.index_by else None

        def write(df: DataFrame) -> str:
            nonlocal index
            folder = f"{name}/_write={self.version + 1}-{uuid.uuid4().hex}"
            if index:
                index = index.write(df, f"{self.path}/{folder}")
            else:
                writer = df.write.partitionBy(*change.partition_by)
                writer.parquet(f"{self.path}/{folder}", compression=COMPRESSION)
            return folder

        df, key, folders = change.rows, [], []
        if isinstance(change, Upsert):
            is_deleted = lit(False) if change.delete is None else change.delete
            df = df.withColumns(
                {"_version": lit(self.version + 1), "_deleted": is_deleted}
            )
            key = list(change.key)
        if name in self._tables and not isinstance(change, Replace):
            table = self._tables[name]
            _validate_key_and_schema(name, table, change.rows.schema, key)
            folders, index = table.folders, table.index and Index(**table.index)
            if len(folders) >= MAX_FOLDERS:
                cutoff = self._folders_to_keep(folders)
                folders = [
                    *folders[:cutoff],
                    write(self._merged(name, table, folders[cutoff:])),
                ]
        folders = [*folders, write(df)]
        return _Table(
            change.rows.schema.jsonValue(), key, folders, index and asdict(index)
        )

    def _merged(
        self,
        name: str,
        table: _Table,
        folders: list[str],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read consecutive ``folders``; if keyed, keep each key's latest row or tombstone."""
        schema = StructType.fromJson(table.schema)
        schema.add("_version", "integer").add("_deleted", "boolean")
        columns, index_filter = list(map(named, schema.names)), lit(True)
        if (
            table.index
            and among is not None
            and {*table.index["columns"]} <= {*among.columns}
        ):
            schema.add(POINT, "long").add(PART, "long")
            index_filter = Index(**table.index).condition(among)

        def scan(scan_folders: list[str]) -> DataFrame:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.path}/{name}"
            )
            df = reader.parquet(*[f"{self.path}/{folder}" for folder in scan_folders])
            if among is not None:
                df = df.filter(index_filter).join(among, among.columns, "left_semi")
            return df.select(*columns)

        if not table.key or len(folders) == 1:
            return scan(folders)
        base = scan(folders[:1])
        deltas = scan(folders[1:])
        latest = top_k_per_group(deltas, table.key, [desc("_version")], 1, rank="_rank")
        return null_safe_anti_join(base, deltas, table.key).union(latest.drop("_rank"))

    def _folders_to_keep(self, folders: list[str]) -> int:
        """Count the oldest ``folders`` that compaction skips.

        Each is larger than all newer ones combined, so it is not worth rewriting.
        """
        sizes = [
            filesystem.size(self.spark, f"{self.path}/{folder}") for folder in folders
        ]
        cutoff = 0
        while cutoff < len(sizes) - 2 and sizes[cutoff] > sum(sizes[cutoff + 1 :]):
            cutoff += 1
        return cutoff

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the last of the consecutively numbered commits without listing them all."""
        version, stride = 0, 1
        while stride:
            if filesystem.exists(self.spark, self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _validate_key_and_schema(
    name: str, table: _Table, schema: StructType, key: list[str]
) -> None:
    expected = StructType.fromJson(table.schema).simpleString()
    actual = schema.simpleString()
    if expected != actual:
        raise ValueError(f"table {name!r} holds {expected}, not {actual}")
    if table.key != key and (table.key or len(table.folders) > 1):
        raise ValueError(f"table {name!r} has the key {table.key}, not {key}")
