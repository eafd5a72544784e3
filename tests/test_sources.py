"""Test edge lists, JSON dictionaries and CSV export. The malformed input files are synthetic."""

import csv
import gzip
import json
import random

import pytest
from pyspark.sql.functions import struct, transform

from linkscout import EdgeList
from linkscout.functions.json_objects import (
    as_integer_text,
    as_text,
    as_text_list,
    with_json_members,
)
from linkscout.jobs.dictionaries import load_dictionary_files
from linkscout.operators.search import parse_posts
from linkscout.sources.csv_export import SCHEMA, read_export, write_export
from linkscout.sources.dictionaries import read_dictionary
from tests.support import make_df, collect_as_dict, collect_sorted_rows


@pytest.fixture
def edge_files(tmp_path):
    edges_dir = tmp_path / "edges"
    edges_dir.mkdir()
    (edges_dir / "plain.txt").write_text("a b\na b extra\na  b\n b\n# note\nlone\n\n")
    (edges_dir / "packed.txt.gz").write_bytes(gzip.compress("é b\r\na\tb\r\n".encode()))
    return str(edges_dir)


def test_edge_list_splits_on_each_space_and_quarantines_malformed_lines(
    spark, edge_files, tmp_path
):
    source = EdgeList(edge_files, quarantine=str(tmp_path / "quarantine"))
    expected = {
        ("a", "b"): 2,
        ("a", ""): 1,
        ("", "b"): 1,
        ("#", "note"): 1,
        ("é", "b"): 1,
    }
    assert collect_as_dict(source.edge_counts(spark)) == expected
    quarantined = collect_as_dict(spark.read.parquet(source.quarantine), "line", "file")
    assert quarantined.keys() == {"", "a\tb", "lone"} and quarantined["lone"].endswith(
        "plain.txt"
    )


def test_strict_mode_error_includes_malformed_line(spark, edge_files):
    with pytest.raises(ValueError, match=r"malformed edge line 'a\\tb' in .*packed"):
        EdgeList(f"{edge_files}/*.gz", strict=True).edge_counts(spark)


def parse_members_in_python(text: str) -> list[tuple] | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        members = json.loads(
            text, object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(members, tuple):
        return None
    return [
        (
            key,
            value if type(value) is str else None,
            str(value) if type(value) is int else None,
            (
                value
                if type(value) is list and all(type(item) is str for item in value)
                else None
            ),
        )
        for key, value in members
    ]


@pytest.mark.parametrize(
    "oversized", ["", f'"long": 1.{"0" * 1100}, '], ids=["plain", "oversized"]
)
def test_json_object_parsing_matches_strict_python_parser(spark, oversized):
    seed_corpus = [
        r'{"a": "x\"y\\", "a": -12, "": ["s", "é\n"], "e": [], "f": [1], "$1": "$0"}',
        '{"n": null, "t": true, "o": {"k": 1, "k": "2"}, "r": 1.0, "x": 1e2, "s": "17"}',
        '{"big": 123456789012345678901234567890, "l": ["a", null], "end": 0}',
        ' {"a": NaN} ',
        '{},{"end":0}]',
        "{}",
    ]
    rng, texts = random.Random(5), list(seed_corpus)
    for _ in range(3000):
        text = rng.choice(seed_corpus)
        offset = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", "", *"\"\\{}[],:0-+.s '/\n\t\0\ufeff"])
        texts.append(
            text[:offset] + inserted + text[offset + rng.choice([0, 0, 1, 3, 99]) :]
        )

    def decode_member(member):
        decoders = (as_text, as_integer_text, as_text_list)
        return struct(
            as_text(member["key"]), *[decoder(member["value"]) for decoder in decoders]
        )

    texts = [(text.replace("{", "{" + oversized, 1),) for text in texts]
    parsed_df = with_json_members(make_df(spark, texts, "body string"))
    decoded_df = parsed_df.select("body", transform("members", decode_member))
    for body, members in decoded_df.collect():
        assert members == parse_members_in_python(body), body


def test_parse_posts_tolerates_oversized_extra_members(spark):
    extra_members = [
        f'"{"k" * 60_000}": 1',
        f'"n": {"9" * 1100}',
        f'"d": {"[" * 50_000}{"]" * 50_000}',
    ]
    bodies = [f'{{"to": "a@x", {member}, "content": "é"}}' for member in extra_members]
    rows = enumerate(
        [*bodies, bodies[2].replace("]", "}", 1), bodies[1].replace('"to"', '"To"')]
    )
    parsed_df = parse_posts(make_df(spark, rows, "post_id bigint, body string"))
    assert collect_sorted_rows(parsed_df, "post_id", "status", "content") == [
        *[(n, "ok", "é") for n in range(3)],
        (3, "bad_json", None),
        (4, "bad_member", None),
    ]


def test_null_description_lines_are_dropped(spark, tmp_path):
    (tmp_path / "1.json").write_text('{"1": ["x", null, "y"], "2": ["x", 1]}')
    assert collect_as_dict(read_dictionary(spark, str(tmp_path), "descriptions")) == {
        "1": ["x", "y"]
    }


def test_dictionary_files_are_fully_loaded_or_rejected(spark, tmp_path):
    input_dir = tmp_path / "the names é"
    input_dir.mkdir()
    (input_dir / "good 100%.json").write_text(
        '{\n"Red": "9", "RED": 10, "Blue": "1", "Blue": null\n}'
    )
    (input_dir / "cut.json").write_text('{"Green": "2", ')
    (input_dir / "empty.json").write_text("")
    quarantine_dir = str(tmp_path / "rejected")
    entries_df = load_dictionary_files(
        spark, str(input_dir), "names", str(tmp_path / "out"), quarantine_dir
    )
    assert collect_sorted_rows(entries_df, "name", "code", "spellings") == [
        ("red", "10", 2)
    ]
    rejected_files = [
        path.rsplit("/", 1)[1]
        for path in collect_as_dict(spark.read.parquet(quarantine_dir))
    ]
    assert rejected_files == ["cut.json", "empty.json"]
    with pytest.raises(ValueError, match="exactly one JSON object"):
        read_dictionary(spark, str(input_dir), "names")


def test_last_dictionary_file_takes_precedence_for_duplicate_keys(spark, tmp_path):
    (tmp_path / "1.json").write_text('{"007": "Old", "7": "Kept"}')
    (tmp_path / "2.json").write_text('{"007": "New"}')
    assert collect_as_dict(read_dictionary(spark, str(tmp_path), "labels")) == {
        "007": "new",
        "7": "kept",
    }


def test_csv_export_round_trips_labels_with_special_characters(spark, tmp_path):
    labels = [
        "a,b",
        'say "x"',
        '"',
        '""',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        " pad ",
        "",
    ]
    rows = [
        (a, b, 1 / 3)
        for a, b in zip([*labels, "#x", "null", "é"], ["", "\t", "\n", *labels])
    ]
    write_export(make_df(spark, rows, SCHEMA).coalesce(1), str(tmp_path / "export"))
    assert collect_sorted_rows(read_export(spark, str(tmp_path / "export"))) == sorted(
        rows
    )
    (csv_path,) = (tmp_path / "export").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [(a, b, float(score)) for a, b, score in csv.reader(csv_file)] == rows
