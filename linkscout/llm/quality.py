"""Quality filters based on repetition and on tokenisation metrics from public vocabularies."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    grouping,
    lit,
    ln,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from linkscout.llm.corpus import (
    to_keyed_structs,
    null_safe_join,
    map_texts,
    row_key,
    staged,
)
from linkscout.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    ByteBpeVocabulary,
    SentencePieceVocabulary,
    vocabulary_file,
)
from linkscout.llm.words import HashedWords, span_coverage_mask, duplicate_mask, offsets

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Characters counted as symbols, and characters that separate words.
SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"

# Unicode scripts that have their own tolerance bands.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Tamil Telugu Thai Georgian"
    " Hangul Ethiopic Khmer Hiragana Katakana Han"
).split()

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, script string, chars_per_token double, chars_per_piece double,"
    " fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation of a ``measure`` from the peer group median, on one ``side`` (-1 or 1).

    The tolerance is the larger of ``slack`` and ``spreads`` robust standard deviations of the peer
    group. Metrics are noisy for short texts, so the latter is scaled up for texts shorter than
    their peers.
    """

    measure: str
    side: int
    slack: float
    spreads: float = 5.0

    def rejects(self, peer_quartiles: Column) -> Column:
        """Return whether a text is outside the band, or null if its value or quartiles are null."""
        q1, median, q3 = (peer_quartiles[self.measure][i] for i in range(3))
        noise_scale = sqrt(
            (1 + try_divide(peer_quartiles["n_words"][1], "n_words")) / 2
        )
        tolerance = self.spreads * noise_scale * (q3 - q1) / _NORMAL_IQR
        return self.side * (col(self.measure) - median) > greatest(
            tolerance, lit(self.slack)
        )


# The slack values allow for texts that quote another language or contain some numbers.
TOLERANCE_BANDS = (
    ToleranceBand("chars_per_token", side=-1, slack=0.5),
    ToleranceBand("chars_per_token", side=1, slack=4.0),
    ToleranceBand("chars_per_piece", side=-1, slack=0.5, spreads=10.0),
    ToleranceBand("fallback_share", side=1, slack=0.2),
    ToleranceBand("token_entropy", side=-1, slack=0.4),
)


def evaluate_quality(
    docs: DataFrame,
    vocabulary_dir: str | None = None,
    bands: Sequence[ToleranceBand] = TOLERANCE_BANDS,
    min_peers: int = 20,
) -> DataFrame:
    """Compute quality metrics for each document and check them against the quality rules.

    Returns ``key``, ``lang``, the metrics, ``base_failed``, ``rejected_by`` and ``kept`` for each
    input row.

    A text fails the base rules if it has fewer than ten words, or if more than 20% of its words
    are in repeated 5-grams. The remaining texts must be within all ``bands`` on these metrics:

    - ``chars_per_token`` and ``chars_per_piece``: characters per byte-level BPE token and per
      SentencePiece token, counting one space per word;
    - ``fallback_share``: the fraction of SentencePiece tokens that are byte fallbacks;
    - ``token_entropy``: the collision entropy of the byte-level tokens in bits. Unlike Shannon
      entropy, its estimates are comparable across text lengths.

    A document's peer group is all distinct texts with the same language and dominant ``script``
    that pass the base rules. A group with fewer than ``min_peers`` texts falls back to grouping by
    script alone. If that group is also too small, no bands apply.

    A null or empty text has no words and null ratios, and fails. Null is treated as a regular
    language. Metrics cover the full text, ids do not affect the result, and duplicate rows get the
    same result. Other columns are ignored, and empty input returns no rows.
    """
    calculator = _MetricsCalculator(
        ByteBpeVocabulary(vocabulary_file(BYTE_BPE_FILE, vocabulary_dir)),
        SentencePieceVocabulary(vocabulary_file(SENTENCEPIECE_FILE, vocabulary_dir)),
    )
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics = map_texts(
        docs.select(row_key(), "lang", "text"), calculator, _METRICS_SCHEMA
    )
    metrics = staged(metrics.withColumn("base_failed", expr(fails_base_rules)))

    quartiles = staged(
        _compute_quartiles(metrics, bands).filter(col("peers") >= min_peers)
    )
    lang_quartiles = quartiles.filter("NOT pooled").selectExpr(
        "script", "lang", "quartiles AS own"
    )
    script_quartiles = quartiles.filter("pooled").selectExpr(
        "script", "quartiles AS pooled"
    )
    joined = null_safe_join(
        null_safe_join(metrics, lang_quartiles, "script", "lang"),
        script_quartiles,
        "script",
    )
    reasons = [
        when(band.rejects(coalesce("own", "pooled")), band.measure) for band in bands
    ]
    rejected_by = array_compact(array(*reasons).cast("array<string>")).alias(
        "rejected_by"
    )
    evaluated = joined.select(*metrics.columns, rejected_by)
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(rejected_by) = 0")
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    rejected_keys = staged(
        evaluate_quality(docs, **options).filter("NOT kept").select("key").distinct()
    )
    return (
        to_keyed_structs(docs).join(rejected_keys, "key", "left_anti").select("doc.*")
    )


def _compute_quartiles(metrics: DataFrame, bands: Sequence[ToleranceBand]) -> DataFrame:
    """Compute length and metric ``quartiles`` per script and language, and ``pooled`` by script."""
    # Exact percentiles store a count per distinct value, so round to keep the cardinality low.
    rounded = {band.measure: F.round(band.measure, 2) for band in bands}
    rounded["n_words"] = exp(F.round(ln("n_words"), 1))
    passed = metrics.filter("NOT base_failed").withColumns(rounded)
    deduplicated = passed.select("script", "lang", "key.version", *rounded).distinct()
    quartiles = [percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in rounded]
    return deduplicated.groupingSets(
        [["script", "lang"], ["script"]], "script", "lang"
    ).agg(
        (grouping("lang") == 1).alias("pooled"),
        count("*").alias("peers"),
        struct(*quartiles).alias("quartiles"),
    )


@dataclass
class _MetricsCalculator:
    """Computes the ``_METRICS_SCHEMA`` columns for a batch of texts."""

    pairs: ByteBpeVocabulary
    pieces: SentencePieceVocabulary

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        words = HashedWords(texts)
        hashes, counts = words.windows(REPEAT_WINDOW)
        normalised_texts = [b" ".join([b"", *text.split()]) for text in texts]
        ids = self.pairs.encode(normalised_texts), self.pieces.encode(normalised_texts)
        ngram_hashes = np.split(hashes, offsets(counts)[1:-1])
        return list(zip(*map(self._measure, texts, words.counts, ngram_hashes, *ids)))

    def _measure(
        self, text: bytes, n_words: int, ngram_hashes: np.ndarray, *ids: np.ndarray
    ) -> tuple:
        characters = text.translate(None, _WHITESPACE).decode(errors="replace")
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (
            n_words,
            len(characters),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_repeated_words(ngram_hashes),
            self._main_script(characters),
            *self._fertility(len(characters) + n_words, *ids),
        )

    def _fertility(self, n_chars: int, tokens: np.ndarray, pieces: np.ndarray) -> tuple:
        if not n_chars:
            return None, None, None, None
        counts = np.unique(tokens, return_counts=True)[1]
        # Add a pseudocount of one colliding token pair to keep the estimate finite.
        n_pairs = math.comb(len(tokens), 2) + 1
        n_collisions = (counts * (counts - 1) // 2).sum() + 1
        return (
            n_chars / len(tokens),
            n_chars / max(len(pieces), 1),
            np.count_nonzero(self.pieces.is_byte[pieces]) / max(len(pieces), 1),
            math.log2(n_pairs / n_collisions),
        )

    def _main_script(self, characters: str) -> str:
        code_units = np.frombuffer(characters.encode("utf-16-le"), "<u2")
        counts = np.bincount(
            self._script_numbers[code_units], minlength=len(SCRIPTS) + 2
        )
        return [*SCRIPTS, "Other"][counts[:-1].argmax()]

    @cached_property
    def _script_numbers(self) -> np.ndarray:
        """Lookup table from UTF-16 code unit to index in ``SCRIPTS``.

        Other letters map to ``len(SCRIPTS)``, and everything else to ``len(SCRIPTS) + 1``.
        """
        bmp_chars = "".join(map(chr, range(1 << 16)))
        script_ids = np.full(len(bmp_chars), len(SCRIPTS) + 1)
        for script_id, name in reversed(list(enumerate([*SCRIPTS, "L"]))):
            for match in regex.finditer(rf"\p{{{name}}}+", bmp_chars):
                script_ids[match.start() : match.end()] = script_id
        return script_ids


def _count_repeated_words(ngram_hashes: np.ndarray) -> int:
    """Count the words covered by n-grams that occur more than once in a text."""
    order = np.argsort(ngram_hashes)
    starts = order[duplicate_mask(ngram_hashes[order])]
    if not len(starts):
        return 0
    return span_coverage_mask(
        starts, starts + REPEAT_WINDOW, len(ngram_hashes) + REPEAT_WINDOW
    ).sum()
