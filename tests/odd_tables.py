"""Generate a small edge-case dataset. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq

from linkscout.sources.tables import SCHEMAS, table_path
from tests.brute_force import pair, random_edges
from tests.support import arrow_table

START = datetime(2025, 1, 6, tzinfo=timezone.utc)
CODES = ["17", "12", "9", "10", "007", "7", "", "é", "a_b", "\uff5e", "\U0001f912"]
SITES = ["north_quay", "NORTH_QUAY", " north_quay ", "fen", ""]
EMAILS = ["a@x", " A@X ", "b@x", " "]
TEXTS = [
    "lantern",
    "LANTERN FEVER",
    "fever",
    "e",
    "%",
    "_",
    " ",
    "",
    "ödem",
    "rsh",
    "rasho",
    "z",
]
MALFORMED_JSON = [
    "",
    "null",
    "[{}]",
    '{"1": "x"',
    '{"1": "x"} tail',
    '{"1": "x"}{}',
    "{'1': 'x'}",
]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, constrained only by each table's data contract."""
    rng = random.Random(seed)
    return {
        "edge_lines": _make_edge_lines(rng),
        "friendships": _make_friendships(rng),
        "co_diagnoses": _make_diagnoses(rng),
        "paper_mentions": _make_mentions(rng),
        "curated_relations": _make_curated_rows(rng),
        "disease_names": [
            *[
                ("Lantern Fever", "12"),
                ("lantern fever", "9"),
                ("Acute lantern fever", "10"),
            ],
            *[
                ("Ödem 100%", "17"),
                ("a_b rash", "nowhere"),
                ("rash", "7"),
                ("Rash ", None),
            ],
            *[
                ("", "3"),
                ("y", ""),
                ("long " * 30 + "fever", "4"),
                ("long " * 29 + "fever", "5"),
            ],
        ],
        "disease_labels": [
            *[("17", 'Say "Ah", twice'), ("12", " padded "), ("9", ""), ("10", None)],
            *[
                ("7", "Two\nLines"),
                ("3", "back\\slash\\"),
                ("", "#Hash"),
                ("4", "cr\rlf\r\n"),
            ],
            *[("5", '"'), ("6", '""'), ("8", "null"), ("unused", "Ö")],
        ],
        "disease_descriptions": [
            *[
                ("17", ["one", None, "", "two"]),
                ("12", []),
                ("9", None),
                ("10", [None]),
            ],
            *[
                (str(code), [None, f"sore lobe{code % 3}"])
                for code in [*range(9), *range(18, 34)]
            ],
        ],
        "dictionary_files": _make_dictionary_files(rng),
        "search_requests": [
            (
                n,
                _random_timestamp(rng, 15, 300),
                _choice_or_null(rng, EMAILS),
                _choice_or_null(rng, TEXTS),
            )
            for n in range(150)
        ],
        "request_posts": _make_posts(),
        "lineitem": [
            (
                rng.choice([0, rng.randrange(30)]),
                _choice_or_null(rng, range(40)),
                _choice_or_null(rng, range(6)),
            )
            for _ in range(120)
        ],
    }


def write_tables(tables: dict[str, list[tuple]], data_dir: str) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return data_dir


def _choice_or_null(rng: random.Random, values):
    return None if rng.random() < 0.12 else rng.choice(values)


def _random_timestamp(rng: random.Random, step_minutes: int, n_steps: int) -> datetime:
    """Return a coarse-grained random timestamp, so ties and exact boundary values occur."""
    return START + timedelta(minutes=step_minutes * rng.randrange(n_steps))


def _make_edge_lines(rng: random.Random) -> list[tuple]:
    lines = [" ".join(edge) for edge in random_edges(rng.random(), size=260)]
    lines += [
        "",
        "lone",
        "1\t2",
        "1\xa02",
        " ",
        "1  2",
        " 1 2",
        "1 2 3",
        "# note",
        '"1" "2"',
    ]
    lines += (
        ["p q"] * 10_000
        + ["p r", "r q"]
        + ["s t"] * 9_999
        + ["t u"]
        + ["island island"]
    )
    lines += [
        line for n in range(120) for line in [f"{n} 17", *[f"17 {n}"] * (n % 3 + 1)]
    ]
    return [
        (n, rng.randint(15, 21), rng.choice(SITES), line)
        for n, line in enumerate(lines)
    ]


def _make_friendships(rng: random.Random) -> list[tuple]:
    ids = [*range(24), -5, 5_000_000_000]
    pairs = [(_choice_or_null(rng, ids), _choice_or_null(rng, ids)) for _ in range(70)]
    pairs += [(rng.randrange(100, 110), rng.randrange(100, 110)) for _ in range(45)]
    pairs += [(0, follower) for follower in range(200, 240)]
    rows = [
        (*endpoints, _choice_or_null(rng, [_random_timestamp(rng, 24 * 60, 168)]))
        for endpoints in pairs
    ]
    return rows + rows[:10]


def _make_diagnoses(rng: random.Random) -> list[tuple]:
    findings = ["confirmed", "confirmed", "ruled_out", "CONFIRMED", "suspected"]
    notes = ["+Kelt -ZR4 +b", "+ - x", "a\t+b", "++ --", " +Ö", ""]
    rows = []
    for obs_id in range(400):
        observed_at = _random_timestamp(rng, 5 * 24 * 60, 30)
        delay = timedelta(hours=rng.choice([-2000, 0, 1, 1, 168, 169]))
        code_pair = [
            _choice_or_null(rng, rng.choice([CODES, range(20)])) for _ in range(2)
        ]
        row = (
            obs_id,
            *[None if code is None else str(code) for code in code_pair],
            _choice_or_null(rng, range(3)),
            _choice_or_null(rng, SITES),
            _choice_or_null(rng, findings),
            _choice_or_null(rng, range(-3, 9)),
            _choice_or_null(rng, [Decimal("-1.05"), Decimal("99999999.99")]),
            _choice_or_null(rng, notes),
            _choice_or_null(rng, [observed_at]),
            observed_at + delay,
            1,
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    unix_epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return [*rows, (-1, "9", "10", *[None] * 6, START, unix_epoch, 1)]


def _make_mentions(rng: random.Random) -> list[tuple]:
    return [
        (
            mention_id,
            _choice_or_null(rng, range(5)),
            _choice_or_null(rng, CODES),
            _choice_or_null(rng, CODES),
            _choice_or_null(
                rng, ["supports", "supports", "refutes", "neutral", "Supports"]
            ),
            _choice_or_null(rng, [0.5, 0.49, 1.0, float("nan")]),
            _choice_or_null(
                rng, [date(2024, 1, 1), date(2024, 10, 1), date(2025, 1, 1)]
            ),
            "tag",
            _choice_or_null(rng, ["", "x leads to y", "X NEVER leads to y"]),
        )
        for mention_id in range(200)
    ]


def _make_curated_rows(rng: random.Random) -> list[tuple]:
    def sample_sites():
        return _choice_or_null(
            rng, [[_choice_or_null(rng, SITES) for _ in range(rng.randrange(5))]]
        )

    return [
        (
            *code_pair,
            sample_sites(),
            sample_sites(),
            _choice_or_null(rng, ["desk", "Desk"]),
            _choice_or_null(rng, [date(2024, 1, 1), date(2024, 10, 1)]),
            _choice_or_null(rng, [True, False]),
            rng.choice([1, 2, 9_998, 9_999, 10_000]),
        )
        for code_pair in sorted(
            {pair(rng.choice(CODES), rng.choice(CODES)) for _ in range(60)}
        )
    ]


def _make_dictionary_files(rng: random.Random) -> list[tuple]:
    values = [
        '"New Ö"',
        '""',
        "null",
        "17",
        "1.5",
        "true",
        '["a", "B"]',
        '["a", 1]',
        "[]",
        "{}",
    ]
    keys = ["17", "12", "9", "007", "Key", "KEY"]
    bodies = MALFORMED_JSON * 3 + [
        "{"
        + ",\n".join(
            f'"{rng.choice(keys)}": {rng.choice(values)}' for _ in range(n % 5)
        )
        + "}"
        for n in range(90)
    ]
    kinds = ["names", "labels", "descriptions"]
    return [
        (n, kinds[n % 3], _random_timestamp(rng, 60, 4), body)
        for n, body in enumerate(bodies)
    ]


def _make_posts() -> list[tuple]:
    bodies = [json.dumps({"to": "a@x", "content": text}) for text in TEXTS] + [
        *MALFORMED_JSON,
        None,
        '{"To": "a@x", "content": "rash"}',
        '{"to": "a@x", "content": 17}',
        '{"to": 1, "to": "", "content": "x", "content": "rash", "more": {"k": 1, "k": 2}}',
        '{"to": "a@x", "content": "rash", "content": null}',
        '{"to": "a@x", "inner": {"content": "rash"}}',
    ]
    rows = [(n, START, body) for n, body in enumerate(bodies)]
    return rows + rows[::3]
