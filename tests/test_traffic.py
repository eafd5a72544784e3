"""Test the shuffle and write volume of jobs whose tables are too large to broadcast."""

import json
import random
from collections import Counter
from contextlib import contextmanager

import pytest

from linkscout import TableStore
from linkscout.graph import reach
from linkscout.jobs import refresh
from linkscout.operators.discovery import discover
from linkscout.operators.search import find_shadowed_names
from linkscout.operators.sketches import estimate_overlap
from linkscout.operators.skew import TILE_ROWS_CONF_KEY
from linkscout.plans import similarity, similarity_sql, streams, streams_sql
from linkscout.sources.store import Append
from tests.support import (
    assert_matches_sql,
    make_edge_counts,
    make_df,
    collect_sorted_rows,
    sample_dir,
)


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def traffic(spark, folder):
    """Count the ``rows`` and ``bytes`` shuffled or written in a block, using Spark's event log."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
    )
    listener_cls = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_cls(*listener_args, conf, sc.hadoopConfiguration())
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            shuffled = task_metrics["Shuffle Write Metrics"]
            written = task_metrics["Output Metrics"]
            totals["rows"] += (
                shuffled["Shuffle Records Written"] + written["Records Written"]
            )
            totals["bytes"] += (
                shuffled["Shuffle Bytes Written"] + written["Bytes Written"]
            )


def random_words(count: int, length: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        for _ in range(count)
    ]


def test_large_dictionary_is_not_shuffled_once_per_character(
    large, tmp_path, monkeypatch
):
    monkeypatch.setattr("linkscout.operators.skew.MAX_BROADCAST_ROWS", 100)
    words = random_words(2000, 30)
    rows = [*zip(words, words), (f"1 {words[0]}", "longer")]
    with traffic(large, tmp_path) as metrics:
        actual = collect_sorted_rows(
            find_shadowed_names(make_df(large, rows, "name string, code string"))
        )
    assert actual == [(words[0], words[0], *rows[-1])]
    assert metrics["rows"] < 20 * len(rows)


def test_confirmed_predictions_shuffle_counts_instead_of_timelines(large, tmp_path):
    with traffic(large, tmp_path) as metrics:
        alerts_df = streams.stream_confirmed_predictions(large, sample_dir("sf0.01"))
    assert_matches_sql(
        alerts_df, streams_sql.STREAM_CONFIRMED_PREDICTIONS, sample_dir("sf0.01")
    )
    assert metrics["bytes"] < 8_500_000


def test_hub_sketch_is_not_shuffled_once_per_pair(large, tmp_path):
    large.conf.set("spark.sql.shuffle.partitions", "64")
    pairs_df = large.range(5000).selectExpr(
        "'hub' || id % 20 AS a_node", "'leaf' || id AS b_node"
    )
    with traffic(large, tmp_path) as metrics:
        actual = collect_sorted_rows(estimate_overlap(pairs_df))
    assert actual == [(*pair, 0.0) for pair in collect_sorted_rows(pairs_df)]
    assert metrics["bytes"] < 1_500_000


def test_reranking_shuffles_numeric_ids_instead_of_codes(large, tmp_path):
    with traffic(large, tmp_path) as metrics:
        reranked_df = similarity.novel_rerank_by_jaccard(large, sample_dir("sf0.01"))
        assert_matches_sql(
            reranked_df, similarity_sql.NOVEL_RERANK_BY_JACCARD, sample_dir("sf0.01")
        )
    assert metrics["bytes"] < 4_800_000


def test_large_refresh_skips_stored_pairs_lookup(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set(TILE_ROWS_CONF_KEY, "900")
    edges = [(str(rng.randrange(90)), str(rng.randrange(90))) for _ in range(400)]
    store = TableStore(session, str(tmp_path))
    tables_read = []

    def read_spy(name, **options):
        tables_read.append(name)
        return TableStore.read(store, name, **options)

    monkeypatch.setattr(store, "read", read_spy)
    refresh.add_edges(store, make_df(session, edges, "src string, dst string"), "all")
    refresh.withdraw_edges(
        store, make_df(session, edges[:200], "src string, dst string"), "half"
    )
    refresh.add_edges(
        store, make_df(session, edges[80:200], "src string, dst string"), "restored"
    )
    assert collect_sorted_rows(store.read(refresh.NOVEL)) == collect_sorted_rows(
        discover(make_edge_counts(spark, edges[80:]))
    )
    assert refresh.PAIRS not in tables_read


def test_index_writes_hashes_without_shuffling_them(large, tmp_path):
    store = TableStore(large, str(tmp_path / "store"))
    num_rows = 100_000
    with traffic(large, tmp_path) as metrics:
        store.commit({"ids": Append(large.range(num_rows), index_by=["id"])})
    assert collect_sorted_rows(store.read("ids", among=large.range(7, 9))) == [
        (7,),
        (8,),
    ]
    parquet_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert metrics["bytes"] - parquet_bytes < 8 * num_rows


def test_estimate_reach_counts_does_not_materialize_sketches(large, monkeypatch):
    materialized_types = set()
    materialize = reach.materialize

    def materialize_spy(df):
        materialized_types.update(dtype for _, dtype in df.dtypes)
        return materialize(df)

    monkeypatch.setattr(reach, "materialize", materialize_spy)
    chain_df = make_edge_counts(large, [(str(n + 1), str(n)) for n in range(6)])
    expected = [(str(n), *[min(n, hops) + 1 for hops in range(1, 5)]) for n in range(7)]
    assert collect_sorted_rows(reach.estimate_reach_counts(chain_df)) == expected
    assert "binary" not in materialized_types
