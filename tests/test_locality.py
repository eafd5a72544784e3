"""Test that work scales with the query or micro-batch, not with graph size or stored history."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkscout import TableStore, adjacency_of, strongest_links
from linkscout.operators.skew import TILE_ROWS_CONF_KEY, Tiling
from linkscout.operators.undirected import suggest_neighbors
from linkscout.plans import ranking, search, similarity
from linkscout.sources.indexes import BUCKET_ROWS_SETTING
from linkscout.sources.tables import SCHEMAS, table_path
from linkscout.streaming import edges as edge_streams
from linkscout.streaming import searches
from linkscout.streaming.name_index import NameIndex
from tests import brute_force
from tests.odd_tables import START, make_edge_case_rows, write_tables
from tests.support import (
    arrow_table,
    make_edge_counts,
    make_df,
    collect_sorted_rows,
    sample_dir,
    settings,
)
from tests.test_top_discoveries import make_hub_graph


@pytest.fixture
def joins(monkeypatch):
    """Record the left, right and output row counts of each many-to-many join."""
    row_counts, original_join = [], Tiling.join

    def join_spy(self, left, right):
        joined_df = original_join(self, left, right)
        row_counts.append((left.count(), right.count(), joined_df.count()))
        return joined_df

    monkeypatch.setattr(Tiling, "join", join_spy)
    return row_counts


def make_follower_edges(num_nodes: int) -> list[tuple]:
    rng = random.Random(num_nodes)
    return [
        (f"n{n}", f"hub{hub}")
        for n in range(num_nodes)
        for hub in rng.sample(range(40), 6)
    ]


def test_suggestions_are_exact_and_scale_linearly_with_many_hubs(spark, joins):
    output_counts = []
    for num_nodes in (1000, 500):
        with settings(spark, {TILE_ROWS_CONF_KEY: 2500}):
            suggestions_df = suggest_neighbors(
                adjacency_of(make_edge_counts(spark, make_follower_edges(num_nodes)))
            )
        output_counts.append(sum(counts[2] for counts in joins))
        joins.clear()
    assert output_counts[0] < 2.2 * output_counts[1]

    adjacency = brute_force.neighbors(make_follower_edges(num_nodes))
    expected = []
    for node, neighbors in sorted(adjacency.items()):
        candidates = sorted(
            (-len(neighbors & adjacency[other]), other)
            for other in adjacency.keys() - neighbors - {node}
        )
        expected += [
            (node, rank, other, -n) for rank, (n, other) in enumerate(candidates[:4], 1)
        ]
    assert (
        collect_sorted_rows(suggestions_df, "node", "rank", "other", "shared")
        == expected
    )


@pytest.mark.parametrize(
    "plan", [ranking.top_for_entity, search.batch_search, similarity.jaccard_rank]
)
def test_walk_joins_exclude_disconnected_components(spark, tmp_path, joins, plan):
    tables, results = make_edge_case_rows(), []
    disconnected_rows = [
        (-n, 1, "fen", f"far{n % 1000} far{n * 7 % 997}") for n in range(1, 6000)
    ]
    for extra_rows in ([], disconnected_rows):
        tables["edge_lines"] += extra_rows
        results.append(
            (
                collect_sorted_rows(plan(spark, write_tables(tables, str(tmp_path)))),
                list(joins),
            )
        )
        joins.clear()
    assert results[0] == results[1] and all(results[0])


def test_entity_adjacent_to_hub_joins_only_its_own_walks(spark, joins):
    edges = make_hub_graph(1, 1, [1])
    with settings(spark, {TILE_ROWS_CONF_KEY: 900}):
        strongest_links(
            make_edge_counts(spark, edges),
            entities=make_df(spark, [("5",)], "entity string"),
        )
    assert sum(counts[2] for counts in joins) < 2 * len(set(edges))


def test_incident_filter_is_applied_before_shuffle(spark):
    incident_df = ranking.incident_filter(spark, sample_dir("sf0.001"), entity="12")
    plan = incident_df._jdf.queryExecution().executedPlan().toString()
    assert "= 12" in plan.rpartition("Exchange")[2] and "edge_lines" in str(
        incident_df.inputFiles()
    )


def deliveries(table: str, day: int) -> list[tuple]:
    """Generate one day of synthetic rows, with the same users but new codes each day."""
    timestamp = START + timedelta(days=day, hours=12)
    return [
        {
            "edge_lines": (
                n,
                2 * day + n // 3,
                "fen",
                f"{day}-{n % 3} {day}-{n % 2 + 1}",
            ),
            "search_requests": (10 * day + n, timestamp, f"{n % 2}@x", "fever"),
            "request_posts": (
                10 * day + n,
                timestamp,
                '{"to": "a@x", "content": "fever"}',
            ),
        }[table]
        for n in range(4)
    ]


def count_scanned_rows(df, session) -> int:
    """Execute ``df`` in ``session`` and count the rows scanned from table store files."""
    dataset = session._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        session._jsparkSession, df._jdf.logicalPlan()
    )
    dataset.collect()
    leaves = dataset.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    store_scans = [
        scan
        for scan in parquet_scans
        if "_write" in scan.relation().partitionSchema().toString()
    ]
    assert all(scan.partitionFilters().nonEmpty() for scan in store_scans)
    return sum(scan.metrics().apply("numOutputRows").value() for scan in store_scans)


@pytest.fixture(scope="module")
def lookups(spark):
    """Count the rows scanned by lookups, keyed by store path and version at read time."""
    scanned_rows = Counter()
    original_read = TableStore.read
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")

    def read_spy(self, name, like=None, among=None):
        result_df = original_read(self, name, like, among)
        if among is not None and name in self:
            row_count = count_scanned_rows(result_df, non_aqe_session)
            scanned_rows[self.path, self.version] += row_count
        return result_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "read", read_spy)
        yield scanned_rows


def test_name_index_is_written_once_and_prunes_unrelated_names(spark, lookups):
    names = [(f"name {n} of many", str(n)) for n in range(200)]
    index = NameIndex(make_df(spark, names, SCHEMAS["disease_names"]))
    baseline = Counter(lookups)
    requests_df = make_df(spark, [("NAME 123 OF",), (None,), ("",)], "content string")
    with settings(spark, {BUCKET_ROWS_SETTING: 1000}):
        results = [
            collect_sorted_rows(index.candidates(requests_df), "name", "code")
            for _ in range(3)
        ]
    assert results == [sorted(names), [names[123]], [names[123]]]
    (scanned_rows,) = (lookups - baseline).values()
    assert scanned_rows < 4000


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("module", "start", "table"),
    [
        (edge_streams, "start_novel_pairs", "edge_lines"),
        (edge_streams, "start_confirmations", "edge_lines"),
        (searches, "start_sessions", "search_requests"),
        (searches, "start_trending", "search_requests"),
        (searches, "start_search_service", "request_posts"),
    ],
    ids=["novel", "alerts", "sessions", "trending", "service"],
)
def test_rows_scanned_per_trigger_do_not_grow_with_history(
    spark, tmp_path, lookups, module, start, table
):
    input_dir = Path(table_path(str(tmp_path), table))
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    names_df = make_df(
        spark, [("Fever", "0-0"), ("Rash", "0-1")], SCHEMAS["disease_names"]
    )
    graph_dfs = [
        make_edge_counts(spark, [("0-0", "0-1")]),
        make_df(spark, [], SCHEMAS["disease_descriptions"]),
    ]
    static_dfs = {
        "start_trending": [names_df],
        "start_search_service": [names_df, *graph_dfs],
    }.get(start, [])
    stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
    (query,) = getattr(module, start)(
        stream_df, *static_dfs, output_dir, interval="0 seconds"
    )
    try:
        for day in range(10):
            pq.write_table(
                arrow_table(deliveries(table, day), SCHEMAS[table]), tmp_path / "draft"
            )
            (tmp_path / "draft").rename(input_dir / f"{day}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert TableStore(spark, output_dir).version == 10
    assert all((output_dir, version) in lookups for version in range(1, 10))
    assert (
        max(lookups[output_dir, version] for version in range(10))
        == lookups[output_dir, 1]
    )
