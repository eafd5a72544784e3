"""End-to-end job tests, including rerun behavior. Email addresses are fictitious."""

import json
from datetime import datetime, timezone

import pytest

from linkscout import Caps, EdgeList, TableStore, rules
from linkscout.cli import main
from linkscout.jobs import (
    dictionaries,
    discovery,
    export,
    history,
    refresh,
    relation_store,
    search,
)
from linkscout.plans.evidence import sql_surface
from linkscout.sources.csv_export import read_export
from tests import brute_force
from tests.brute_force import random_edges
from tests.support import (
    make_edge_counts,
    make_df,
    collect_as_dict,
    collect_sorted_rows,
    sample_dir,
)
from tests.test_discovery import EDGES, LINES

NAMES = {"Red Bolt": "10", "Blue Bolt": "3", "Lone Ring": "77", "Bare Nut": "4"}
LABELS = {"1": "Gear, Small", "10": "Red Bolt"}
DESCRIPTIONS = {"1": ["gear", "steel"], "10": [], "9": ["rod"]}


@pytest.fixture
def at(tmp_path):
    """Write an edge list and the three dictionaries to ``tmp_path``, and return a path resolver."""
    (tmp_path / "edges").write_text("\n".join([*LINES, "malformed"]))
    for name, content in {
        "names": NAMES,
        "labels": LABELS,
        "descriptions": DESCRIPTIONS,
    }.items():
        (tmp_path / name).write_text(json.dumps(content))
    return lambda name: str(tmp_path / name)


@pytest.mark.parametrize(
    ("text", "answer"),
    [
        ("RED", ("10", "ok", "red bolt\nweight 3\ngear\nsteel")),
        ("ring", ("77", "no_results", None)),
        ("%", (None, "no_match", None)),
    ],
)
def test_search_refreshes_export_only_on_match(spark, at, tmp_path, text, answer):
    paths = search.DictionaryPaths(at("names"), at("labels"), at("descriptions"))
    result_df = search.search_entity(
        spark, text, EdgeList(at("edges")), paths, at("csv"), at("answer")
    )
    assert collect_sorted_rows(result_df) == [answer]
    assert (tmp_path / "csv").exists() == (answer[0] is not None)


def test_backlog_rerun_keeps_one_answer_per_request(spark, at):
    requests = [(1, "a@x", "bolt"), (2, None, "nut"), (3, "b@x", "")]
    for rows in (requests[:2], requests[1:]):
        outbox_df = search.answer_backlog(
            make_df(spark, rows, "request_id bigint, recipient string, content string"),
            make_df(spark, NAMES.items(), "name string, code string"),
            make_edge_counts(spark, EDGES),
            make_df(spark, DESCRIPTIONS.items(), "code string, lines array<string>"),
            at("answers"),
        )
    assert collect_sorted_rows(outbox_df) == [
        (1, "a@x", "3", "ok", "blue bolt\nweight 1\nrod"),
        (2, None, "4", "ok", "bare nut"),
        (3, "b@x", None, "no_match", None),
    ]


def test_post_ingestion_is_idempotent(spark, at):
    rows = [(1, None, '{"to": "a@x", "content": ""}')] * 2 + [(2, None, "not json")]
    posts_df = make_df(
        spark, rows, "post_id bigint, received_at timestamp, body string"
    )
    search.take_in_posts(posts_df, at("intake"))
    store = search.take_in_posts(posts_df, at("intake"))
    assert collect_sorted_rows(
        store.read("requests"), "post_id", "content", "deliveries"
    ) == [(1, "", 2)]
    assert collect_sorted_rows(store.read("quarantine"), "body", "status") == [
        ("not json", "bad_json")
    ]


def test_export_is_sorted_and_overwritten_by_empty_result(spark, at):
    command = [
        "export",
        "--edges",
        at("edges"),
        "--labels",
        at("labels"),
        "--output",
        at("csv"),
    ]
    main([*command, "--size", "3"])
    assert [tuple(row) for row in read_export(spark, at("csv")).collect()] == [
        ("gear, small", "red bolt", 1.0),
        ("red bolt", "red bolt", 1 / 3),
        ("red bolt", "4", 1 / 3),
    ]
    main([*command, "--candidate-cap", "1"])
    assert read_export(spark, at("csv")).isEmpty()


def test_discovery_overwrites_output_unless_strict_mode_fails(spark, at):
    command = ["discover", "--edges", at("edges"), "--output", at("novel")]
    main([*command, "--known-cap", "none"])
    main([*command, "--candidate-cap", "3"])
    with pytest.raises(ValueError, match="'malformed'"):
        main([*command, "--strict"])
    assert collect_as_dict(spark.read.parquet(at("novel"))) == brute_force.novel(
        EDGES, candidate_cap=3
    )
    assert collect_sorted_rows(spark.read.parquet(at("novel.malformed")), "line") == [
        ("malformed",)
    ]


def test_overwrites_partial_output_but_not_unrelated_files(spark, at, tmp_path):
    (tmp_path / "novel" / "_temporary").mkdir(parents=True)
    (tmp_path / "novel" / "part-00000.snappy.parquet").write_text("cut off")
    main(["discover", "--edges", at("edges"), "--output", at("novel")])
    assert collect_as_dict(spark.read.parquet(at("novel"))) == brute_force.novel(EDGES)
    for invalid_path in (str(tmp_path), at("edges")):
        with pytest.raises(FileExistsError):
            discovery.write_novel_pairs(spark, EdgeList(at("edges")), invalid_path)
    assert (tmp_path / "edges").is_file()


def test_republishing_overwrites_ranking(spark, at):
    labels_df = make_df(spark, LABELS.items(), "code string, label string")
    for rows in ([("x", "y", 9)], [("1", "2", 2), ("1", "10", 2), ("3", "4", 8)]):
        relations_df = make_df(
            spark, rows, "a_node string, b_node string, _weight bigint"
        )
        ranking_df = export.publish_ranking(relations_df, labels_df, at("ranking"))
    assert collect_sorted_rows(ranking_df, "rank", "b_label", "score") == [
        (1, "4", 1.0),
        (2, "red bolt", 0.25),
        (3, "2", 0.25),
    ]


def test_incremental_refresh_applies_added_and_withdrawn_edges(session, at):
    first_batch = random_edges(21, 12, 50)
    second_batch = random_edges(22, 14, 30)
    steps = [
        (refresh.add_edges, first_batch, "first", first_batch),
        (refresh.add_edges, second_batch, "second", first_batch + second_batch),
        (refresh.withdraw_edges, first_batch, "first", second_batch),
    ]
    before = {}
    for apply_update, edges, delivery_id, remaining_edges in steps:
        edges_df = make_df(session, edges, "src string, dst string")
        assert apply_update(
            TableStore(session, at("store")), edges_df, delivery_id, Caps(3, 12)
        )
        assert not apply_update(
            TableStore(session, at("store")), edges_df, delivery_id, Caps(3, 12)
        )
        store, after = TableStore(session, at("store")), brute_force.novel(
            remaining_edges, 3, 12
        )
        assert collect_as_dict(store.read("novel")) == after
        assert collect_as_dict(
            store.read("changes"), "a_node", "b_node", "new_weight"
        ) == {
            node_pair: after.get(node_pair)
            for node_pair in before | after
            if before.get(node_pair) != after.get(node_pair)
        }
        before = after


def test_excess_withdrawal_or_cap_mismatch_fails_without_modifying_store(spark, at):
    store = TableStore(spark, at("store"))
    refresh.add_edges(store, make_df(spark, EDGES, "src string, dst string"), "all")
    with pytest.raises(Exception, match="more edges withdrawn than stored: '2 1'"):
        refresh.withdraw_edges(
            store, make_df(spark, [("2", "1")], "src string, dst string"), "bad"
        )
    with pytest.raises(ValueError, match="built with caps"):
        refresh.add_edges(
            TableStore(spark, at("store")), store.read("edges"), "more", Caps(2, 2)
        )
    assert collect_as_dict(
        TableStore(spark, at("store")).read("novel")
    ) == brute_force.novel(EDGES)


def test_backfill_resumes_without_rewriting_completed_batches(spark, at):
    lines = [(1, "malformed"), (2, "a b"), (2, "b c"), (4, "a c"), (5, "a c")]
    lines_df = make_df(spark, lines, "batch_no int, line string")
    history.backfill_history(lines_df.filter("batch_no < 3"), at("history"), Caps(2, 2))
    completed_dirs = TableStore(spark, at("history")).folders_in_use()
    history_df = history.backfill_history(
        lines_df, at("history"), Caps(2, 2), batches_per_pass=1
    )
    assert collect_sorted_rows(history_df) == [
        (1, 0, 0, 0, 0),
        (2, 2, 1, 1, 1),
        (4, 3, 1, 0, 0),
        (5, 2, 1, 1, 1),
    ]
    assert TableStore(spark, at("history")).folders_in_use()[:1] == completed_dirs


def test_merge_permanently_drops_pairs_that_reach_cap(spark, at):
    witness_schema = "_positive_witness array<string>, _negative_witness array<string>"
    seed_rows = [
        ("a", "b", ["z", None], None, 1),
        ("c", "d", [], [], 3),
        ("e", "f", None, [], 1),
    ]
    observation_rows = [
        (*node_pair, "fen", "confirmed")
        for node_pair in ["ba", "cd", "xy", (None, "a")]
    ]
    observations_df = make_df(
        spark, observation_rows, "src string, dst string, site string, finding string"
    )
    store = TableStore(spark, at("store"))
    hooks = rules.clinical_findings()
    seed_df = make_df(
        spark,
        seed_rows,
        f"a_node string, b_node string, {witness_schema}, _weight bigint",
    )
    for delivery_id in ("monday", "monday", "tuesday"):
        relation_store.initialize_relations(store, seed_df, cap=4)
        relation_store.merge_observations(
            store, observations_df, "src", "dst", hooks, delivery_id, cap=4
        )
    assert collect_sorted_rows(relation_store.relations_with_actions(store)) == [
        ("a", "b", ["fen", "fen", "z"], [], 3, "updated"),
        ("e", "f", [], [], 1, "kept"),
        ("x", "y", ["fen", "fen"], [], 2, "updated"),
    ]


def test_label_revisions_handle_late_and_duplicate_files(spark, at):
    bodies = [
        '{"1": "Old", "2": "Old"}',
        '{"1": null, "10": 5}',
        '{"2": "New"}',
        "{cut",
    ]
    files = [
        (n, datetime(2025, 1, 1, tzinfo=timezone.utc), body)
        for n, body in enumerate(bodies)
    ]
    store = TableStore(spark, at("store"))
    dictionaries.initialize_labels(
        store, make_df(spark, LABELS.items(), "code string, label string")
    )
    for batch in (files[1:], files[:1], files * 2):
        revisions_df = make_df(
            spark, batch, "file_id bigint, published_at timestamp, body string"
        )
        labels_df = dictionaries.revise_labels(store, revisions_df)
        assert collect_sorted_rows(labels_df) == [
            ("10", "red bolt", None),
            ("2", "new", 2),
        ]
    assert collect_sorted_rows(store.read("quarantine"), "file_id") == [(3,)]


def test_custom_sql_preserves_literal_braces(spark):
    query = "SELECT DISTINCT length(a_node) FROM my_validated WHERE a_node RLIKE '^[0-9]{2}$'"
    assert collect_sorted_rows(
        sql_surface(spark, sample_dir("sf0.001"), query, prefix="my")
    ) == [(2,)]


def test_plan_accepts_cli_arguments(spark, at):
    command = ["plan", "--name", "incident_filter", "--data-dir", sample_dir("sf0.001")]
    main([*command, "--argument", "entity=12", "--output", at("incident")])
    assert {
        "12" in node_pair
        for node_pair in collect_as_dict(spark.read.parquet(at("incident")))
    } == {True}
    with pytest.raises(ValueError, match="not 'site'"):
        main([*command, "--argument", "site=fen", "--output", at("incident")])
