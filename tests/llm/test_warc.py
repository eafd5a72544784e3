"""Test lossless WARC round trips and record recovery after simulated corruption."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from linkscout.llm import queries, warc
from linkscout.llm.corpus import SCHEMAS
from linkscout.llm.warc_records import build_record, gzip_member, salvage_records
from tests.llm.made_up import random_words, sample_rows, with_conflicting_columns
from tests.support import make_df, in_order, collect_sorted_rows, sample_dir

LIMIT = 1 << 20


def make_record(record_id: int, block: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-01-06",
    }
    return build_record(fields, block)


def expected_pages(rows: list[tuple]) -> list[tuple]:
    """Return the expected (page_id, payload, record_type, refers_to) for each (page_id, html)."""
    first_id_by_html = {}
    for page_id, html in in_order(rows)[::-1]:
        if page_id is not None:
            first_id_by_html[html or ""] = page_id
    field_builders = {
        True: lambda first_id: ("response", None),
        False: lambda first_id: ("revisit", first_id),
    }
    return in_order(
        (page_id, (html or "").encode(), *field_builders[page_id == first_id](first_id))
        for page_id, html in rows
        for first_id in [first_id_by_html.get(html or "")]
    )


@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_recovers_intact_records_and_accounts_for_all_bytes(pack):
    rng = random.Random(1)
    blocks = [
        " ".join(random_words(rng, 30)).encode() + b"\x1f\x8b\x08WARC/1.0\r\n"
        for _ in range(8)
    ]
    for _ in range(400):
        records = [
            pack(make_record(*indexed_block)) for indexed_block in enumerate(blocks)
        ]
        corrupt_indices = rng.sample(range(len(records)), 3)
        for index in corrupt_indices:
            record = records[index]
            offset = rng.randrange(len(records[index]))
            noise = rng.randbytes(rng.choice([0, 1, 40]))
            records[index] = (
                record[:offset] + noise + record[offset + rng.choice([0, 1, 9999]) :]
            )
        data = b"".join(records)
        entries = list(salvage_records(data, LIMIT))
        payloads = [entry["payload"] for entry in entries if "payload" in entry]
        assert (
            {block for i, block in enumerate(blocks) if i not in corrupt_indices}
            <= set(payloads)
            <= {*blocks}
        )
        boundaries = list(accumulate((entry["length"] for entry in entries), initial=0))
        assert boundaries == [*(entry["offset"] for entry in entries), len(data)]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"noise", "no_version_line"),
        (make_record(1, b"text").replace(b"WARC-Date", b"Date"), "bad_header"),
        (make_record(1, b"text").replace(b"Length: 4", b"Length: 5"), "bad_length"),
        (make_record(1, b"text").replace(b"Length: 4", b"Length: 4000"), "truncated"),
        (make_record(1, b"text").replace(b"text", b"test"), "bad_block_digest"),
        (gzip_member(make_record(1, b"text"))[:-8] + bytes(8), "bad_gzip"),
        (gzip_member(make_record(1, bytes(2 * LIMIT))), "oversized_member"),
        (gzip_member(b"no record"), "no_version_line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, problem):
    gap, recovered = salvage_records(
        damaged + gzip_member(make_record(2, b"later")), LIMIT
    )
    assert gap == {"offset": 0, "length": len(damaged), "problem": problem}
    assert recovered["payload"] == b"later"


def test_parses_multi_record_gzip_member_with_folded_headers():
    folded_record = make_record(2, b"b").replace(
        b"WARC-Date:", b"Note: one\r\n\ttwo\r\nwarc-date:"
    )
    entries = list(
        salvage_records(
            gzip.compress(make_record(1, b"a") + b"?" + folded_record), LIMIT
        )
    )
    assert [entry.get("payload") for entry in entries] == [b"a", None, b"b"]
    assert entries[2]["fields"]["note"] == "one two"


@pytest.mark.side_by_side
def test_edge_case_pages_round_trip_through_standard_gzip_files(strained, tmp_path):
    nested_record = make_record(1, b"inner").decode()
    pages = [
        (3, None),
        (4, ""),
        (None, ""),
        (None, "lone"),
        (5, "é\0\r\n\r\n"),
        (6, nested_record),
    ]
    pages += [(n, "hot") for n in range(10, 60)] + [
        (10, "hot"),
        (11, "hot"),
        (7, "x" * 2**24),
    ]
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: forged"]
    rows = [(page_id, urls[n % 3], html) for n, (page_id, html) in enumerate(pages)]
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        with_conflicting_columns(make_df(strained, rows, SCHEMAS["pages"])),
        str(archive_dir),
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in archive_dir.glob("part-*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\nWARC-Target-URI: ") == len(pages)
        and decompressed.count(b"\nhot\r") == 2
    )

    entries_df = warc.scan_archives(strained, str(archive_dir))
    result_df = warc.extract_archived_pages(
        warc.quarantine_gaps(entries_df, str(tmp_path / "gaps")), "payload"
    )
    assert collect_sorted_rows(
        result_df, "page_id", "payload", "record_type", "refers_to"
    ) == expected_pages(pages)
    assert strained.read.parquet(str(tmp_path / "gaps")).isEmpty()


@pytest.mark.side_by_side
def test_corrupt_response_is_quarantined_and_its_revisit_has_null_payload(
    spark, tmp_path
):
    rows = [(1, "u", "same"), (2, "u", "same"), (3, "u", "other")]
    warc.write_archives(make_df(spark, rows, SCHEMAS["pages"]), str(tmp_path / "sound"))
    data = bytearray().join(
        file.read_bytes() for file in (tmp_path / "sound").glob("part-*")
    )
    (response,) = [
        entry
        for entry in salvage_records(bytes(data), LIMIT)
        if entry.get("payload") == b"same"
    ]
    data[response["offset"] + 40] ^= 1
    (tmp_path / "damaged.warc.gz").write_bytes(data)
    entries_df = warc.scan_archives(spark, str(tmp_path / "damaged.warc.gz"))
    result_df = warc.extract_archived_pages(
        warc.quarantine_gaps(entries_df, str(tmp_path / "gaps")), "payload"
    )
    assert collect_sorted_rows(result_df, "page_id", "payload") == [
        (2, None),
        (3, b"other"),
    ]
    gaps_df = spark.read.parquet(str(tmp_path / "gaps"))
    assert collect_sorted_rows(gaps_df, "offset", "length") == [
        (response["offset"], response["length"])
    ]


@pytest.mark.side_by_side
def test_sample_pages_round_trip_with_matching_digests(spark):
    assert collect_sorted_rows(
        queries.archive_round_trip(spark, sample_dir("sf0.01"))
    ) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *rest,
        )
        for page_id, payload, *rest in expected_pages(
            sample_rows("pages", "page_id", "html")
        )
    ]


@pytest.mark.side_by_side
def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(
        make_df(spark, [], SCHEMAS["pages"]), str(tmp_path / "archives")
    )
    assert warc.scan_archives(spark, str(tmp_path / "archives")).isEmpty()
