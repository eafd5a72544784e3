"""Helpers for building small synthetic test corpora with edge-case rows."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from linkscout.llm.corpus import SCHEMAS
from linkscout.sources.tables import table_path
from tests.support import make_df, sample_dir

# Extra input columns whose names collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "key doc row content node bucket root size rank kept line lines words blob copies rate target"
    " length start offset host path shape payload query score n_words count position a.b"
).split()

_SYLLABLES = "an er th on re st ing tion ed ly ou ha ti wh es or in en é ß".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for pos in rng.sample(range(len(edited)), num_edits):
        (edited[pos],) = random_words(rng, 1)
    return edited


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_texts(first_id: int = 1000, long_words: int = 60_000) -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, a long text, and duplicate rows and IDs."""
    rng = random.Random(first_id)
    duplicate_text, shared_text = (" ".join(random_words(rng, 40)) for _ in range(2))
    texts = [None, "", " \t\n\v\f\r", "one", "Two words", "two  WORDS"]
    texts += [
        "a\xa0b \x1c c\0d \U0001f912",
        " ".join(random_words(rng, long_words)),
        shared_text,
    ]
    rows = list(enumerate(texts, first_id))
    rows += [(first_id + 20, duplicate_text)] * 2
    rows += [(first_id + 21, " ".join(random_words(rng, 30))) for _ in range(2)]
    rows += [(None, shared_text), (None, " ".join(random_words(rng, 30))), (None, None)]
    return [*rows, (-(2**62), "low")]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("tags"))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding conflicting columns."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    return with_conflicting_columns(make_df(spark, padded_rows, SCHEMAS["documents"]))


def sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        table_path(sample_dir(scale), table), columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def groups_of(edges: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, set]:
    """Map each node in ``edges`` to its connected component."""
    components: dict[Hashable, set] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return components
