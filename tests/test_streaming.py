"""Test that streaming jobs match batch results across incremental input, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkscout import TableStore
from linkscout.cli import main
from linkscout.plans import streams_sql
from linkscout.sources.tables import SCHEMAS, stream_table, table_path
from linkscout.streaming.edges import start_known_relations
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    collect_as_dict,
    collect_sorted_rows,
)

BATCH_NO, RECEIVED_AT = 1, 10

# Job name -> (source table, input sort column index or None, output table, reference SQL).
JOBS = {
    "stream-known": ("edge_lines", None, "known", streams_sql.STREAM_KNOWN_RELATIONS),
    "stream-novel": ("edge_lines", None, "novel", streams_sql.STREAM_NOVEL_PAIRS),
    "stream-alerts": (
        "edge_lines",
        BATCH_NO,
        "alerts",
        streams_sql.STREAM_CONFIRMED_PREDICTIONS,
    ),
    "stream-verdicts": (
        "co_diagnoses",
        None,
        "verdicts",
        streams_sql.STREAM_VALIDATED_RELATIONS,
    ),
    "stream-weeks": ("co_diagnoses", None, "weeks", streams_sql.STREAM_PAIR_WINDOWS),
    "stream-walks": (
        "co_diagnoses",
        RECEIVED_AT,
        "walks",
        streams_sql.STREAM_PATIENT_WALKS,
    ),
    "stream-sessions": (
        "search_requests",
        None,
        "sessions",
        streams_sql.STREAM_SEARCH_SESSIONS,
    ),
    "stream-trending": (
        "search_requests",
        None,
        "trending",
        streams_sql.STREAM_TRENDING_ENTITIES,
    ),
    "stream-service": (
        "request_posts",
        None,
        "outbox",
        streams_sql.REQUEST_SERVICE_STREAM,
    ),
}

# Job name -> (side output table, SQL for its expected IDs).
SIDE_TABLES = {
    "stream-weeks": (
        "set_aside",
        """SELECT DISTINCT obs_id FROM co_diagnoses WHERE first_code IS NULL OR second_code IS NULL
        OR coalesce(epoch(received_at) - epoch(observed_at) > 168 * 3600, true)""",
    ),
    "stream-service": (
        "quarantine",
        f"SELECT post_id FROM ({streams_sql.REQUEST_SERVICE_STREAM}) WHERE status = 'bad_request'",
    ),
}


def simulate_crash_before_checkpoint_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to mimic a crash between the store and Spark commits."""
    commits_dir = output / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", JOBS)
def test_output_matches_sql_after_each_batch_and_restart(spark, tmp_path, job):
    source, sort_index, table, expected_sql = JOBS[job]
    tables = make_edge_case_rows()
    rows = tables[source]
    random.Random(3).shuffle(rows)
    if sort_index is not None:
        rows.sort(key=lambda row: row[sort_index])
    data_dir = write_tables(tables, str(tmp_path))
    output = tmp_path / "output"
    input_dir = Path(table_path(data_dir, source))
    input_dir.unlink()
    input_dir.mkdir()
    command = [job, "--data-dir", data_dir, "--output", str(output)]
    if job == "stream-known":
        command += ["--rejected", str(tmp_path / "rejected")]

    for part in range(3):
        batch_rows = rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3]
        pq.write_table(
            arrow_table(batch_rows, SCHEMAS[source]), input_dir / f"{part}.parquet"
        )
        main(command)
        store = TableStore(spark, str(output))
        assert_matches_sql(
            store.read(table).drop("received_on"), expected_sql, data_dir
        )
        simulate_crash_before_checkpoint_commit(output)

    assert not store.read(table).isEmpty()
    if job in SIDE_TABLES:
        side_table, expected_ids_sql = SIDE_TABLES[job]
        side_df = store.read(side_table)
        assert_matches_sql(
            side_df.select(side_df.columns[0]), expected_ids_sql, data_dir
        )
    if job == "stream-known":
        malformed = sorted((row[3],) for row in rows if " " not in row[3])
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / "rejected")), "line")
            == malformed
        )


@pytest.mark.side_by_side
def test_alerts_stream_fails_on_out_of_order_batch(spark, tmp_path):
    input_dir = Path(table_path(str(tmp_path), "edge_lines"))
    input_dir.mkdir()

    def ingest_batch(batch_no: int, *lines: str) -> None:
        rows = arrow_table(
            [(0, batch_no, "fen", line) for line in lines], SCHEMAS["edge_lines"]
        )
        pq.write_table(rows, input_dir / f"{batch_no}.parquet")
        main(
            [
                "stream-alerts",
                "--data-dir",
                str(tmp_path),
                "--output",
                str(tmp_path / "output"),
            ]
        )

    ingest_batch(2, "a c")
    with pytest.raises(Exception, match="lines of batch 1 arrived after batch 2"):
        ingest_batch(1, "a b", "b c")


@pytest.mark.side_by_side
def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    input_dir = Path(table_path(str(tmp_path), "edge_lines"))
    output = str(tmp_path / "output")
    input_dir.mkdir()
    lines_df = stream_table(spark, str(tmp_path), "edge_lines", files_per_trigger=1)
    queries = start_known_relations(
        lines_df, output, str(tmp_path / "bad"), 2, "100 milliseconds"
    )
    try:
        for n, expected in enumerate([{("a", "b"): 1}, {}, {}]):
            staging_path = tmp_path / "draft"
            pq.write_table(
                arrow_table([(n, n, "fen", "b a")], SCHEMAS["edge_lines"]), staging_path
            )
            staging_path.rename(input_dir / f"{n}.parquet")
            queries[0].processAllAvailable()
            known_df = TableStore(spark, output).read("known")
            assert collect_as_dict(known_df, "a_node", "b_node", "_weight") == expected
    finally:
        for query in queries:
            query.stop()
