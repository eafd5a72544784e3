"""Test the table store's atomic commits, upserts and exactly-once commit tracking."""

from pathlib import Path

import pytest
from pyspark.sql.functions import isnull, raise_error

from linkscout.sources import indexes
from linkscout.sources import store as store_module
from linkscout.sources.store import Append, Replace, TableStore, Upsert
from tests.support import make_df, collect_as_dict, settings


@pytest.fixture
def rows(spark):
    return lambda values: make_df(spark, values.items(), "key string, value int")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path / "store"))


def test_upserts_insert_update_and_delete_across_compactions(rows, reopen, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {}
    for updates in [
        {"a": 1, None: 2},
        {"b": 3},
        {"a": None, None: 4},
        {},
        {"a": 5, "z": None},
    ]:
        reopen().commit({"t": Upsert(rows(updates), ["key"], isnull("value"))})
        expected = {key: value for key, value in (expected | updates).items() if value}
        assert collect_as_dict(reopen().read("t")) == expected
        assert len(reopen().folders_in_use()) <= 3
    assert all(Path(folder).is_dir() for folder in reopen().folders_in_use())


def test_compaction_does_not_rewrite_large_base_folder(rows, reopen, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {f"key {n}": n for n in range(20_000)}
    reopen().commit({"t": Replace(rows(expected))})
    base_folders = reopen().folders_in_use()
    for n in range(4):
        reopen().commit(
            {"t": Upsert(rows({f"key {n}": None}), ["key"], isnull("value"))}
        )
        del expected[f"key {n}"]
    assert reopen().folders_in_use()[:1] == base_folders
    assert collect_as_dict(reopen().read("t")) == expected


def test_partitioned_table_supports_empty_first_append_and_compaction(
    rows, reopen, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    expected = {}
    for batch in [{}, {"a": 1, "b": 2}, {}, {"c": 1}]:
        reopen().commit({"t": Append(rows(batch), partition_by=["value"])})
        expected |= batch
        assert collect_as_dict(reopen().read("t")) == expected


@pytest.mark.parametrize("max_points", [1, 100])
def test_lookup_finds_keys_across_folders_with_different_bucket_counts(
    spark, rows, reopen, monkeypatch, max_points
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    monkeypatch.setattr(indexes, "MAX_POINTS", max_points)
    lookup_keys_df = rows(dict.fromkeys(["0", "5", "20", "absent"])).select("key")
    with settings(spark, {indexes.BUCKET_ROWS_SETTING: 4}):
        for num_rows in (30, 0, 9, 1):
            updates_df = rows({str(n): num_rows for n in range(num_rows)})
            reopen().commit({"t": Upsert(updates_df, ["key"], index_by=["key"])})
    assert collect_as_dict(reopen().read("t", among=lookup_keys_df)) == {
        "0": 1,
        "5": 9,
        "20": 30,
    }
    assert reopen().read("t").count() == 30


def test_commit_rejects_schema_or_key_mismatch(rows, reopen):
    reopen().commit({"t": Upsert(rows({"a": 1}), ["key"])})
    for change in (
        Upsert(rows({"b": 2}).drop("value"), ["key"]),
        Append(rows({"b": 2})),
    ):
        with pytest.raises(ValueError, match="table 't'"):
            reopen().commit({"t": change})


def test_failed_commit_leaves_all_tables_unchanged(rows, reopen):
    reopen().commit(
        {"first": Replace(rows({"a": 1})), "log": Append(rows({"a": 1}))}, "one"
    )
    failing_df = rows({"b": 2}).withColumn("value", raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        reopen().commit(
            {"first": Replace(rows({"b": 2})), "log": Append(failing_df)}, "two"
        )
    store = reopen()
    assert store.has_applied("one") and not store.has_applied("two")
    assert (
        collect_as_dict(store.read("first"))
        == collect_as_dict(store.read("log"))
        == {"a": 1}
    )

    store.commit(
        {"first": Replace(rows({"b": 2})), "log": Append(rows({"b": 2}))}, "two"
    )
    assert collect_as_dict(reopen().read("first")) == {"b": 2}
    assert collect_as_dict(reopen().read("log")) == {"a": 1, "b": 2}


def test_stale_writer_cannot_overwrite_concurrent_commit(rows, reopen):
    first_writer, stale_writer = reopen(), reopen()
    first_writer.commit({"t": Replace(rows({"a": 1}))})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"t": Replace(rows({"b": 2}))})
    assert collect_as_dict(reopen().read("t")) == {"a": 1}


def test_reading_missing_table_raises_unless_schema_is_provided(rows, reopen):
    assert reopen().read("t", like=rows({"a": 1})).isEmpty()
    with pytest.raises(KeyError):
        reopen().read("t")
