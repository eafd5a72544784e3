"""Match search texts to dictionary names using equi-joins instead of a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    contains,
    count,
    explode,
    length,
    lit,
    lower,
    struct,
    substr,
    when,
)

from linkscout.operators.sieve import sparse_lookup_join
from linkscout.operators.skew import repartition_for_fanout
from linkscout.scratch import materialize

# Prefix lengths in bytes. Each text is looked up by the longest prefix that fits.
ANCHOR_WIDTHS = (1, 4, 8, 16)

# Texts up to this length get one edit position per character; longer texts get one per segment.
MAX_EDIT_POSITIONS = 128


def normalize_names(names: DataFrame) -> DataFrame:
    """Drop null codes and deduplicate by lower-cased ``name``, keeping the smallest ``code``."""
    normalized = names.filter("code IS NOT NULL").select(
        lower("name").alias("name"), "code"
    )
    return (
        repartition_for_fanout(normalized, "name")
        .groupBy("name")
        .agg(F.min("code").alias("code"))
    )


def get_distinct_search_texts(df: DataFrame, column: str) -> DataFrame:
    """Materialize the distinct, non-empty, lower-cased values of ``column`` as ``text``."""
    return materialize(
        df.select(lower(column).alias("text")).filter("text != ''").distinct()
    )


def match_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the smallest ``name`` containing each ``text``, its ``code`` and the match count.

    Unmatched texts are omitted, and the result is materialized for lookups. Substrings are
    aggregated before the join, so one common to all names does not send the dictionary to one task.
    """
    best_match = F.min(struct("name", "code")).alias("best")
    by_text = _generate_candidate_substrings(texts, names).distinct().groupBy("text")
    matches = by_text.agg(best_match, count("*").alias("matches")).join(
        texts, "text", "left_semi"
    )
    return materialize(matches.select("text", "best.*", "matches"))


def match_text(text: str | None, names: DataFrame) -> DataFrame:
    """Resolve a single search text to a ``name`` and ``code``, returning at most one row."""
    search_text = lower(lit(text or None).cast("string"))
    normalized = names.filter("code IS NOT NULL").select(
        lower("name").alias("name"), "code"
    )
    return (
        normalized.filter(contains("name", search_text))
        .orderBy("name", "code")
        .limit(1)
    )


def suggest_spellings(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the smallest name at edit distance 1 from each ``text``, if any, as ``suggestion``.

    Strings one edit apart share the prefix before the edit and the suffix after it. Those form the
    join key, so Levenshtein distance is computed only on the segments in between.
    """
    distinct_names = normalize_names(names).select("name")
    name_lengths = names.select(length(lower("name")).alias("size")).distinct()
    candidate_lengths = name_lengths.selectExpr(
        "explode(array(size - 1, size, size + 1)) AS size"
    )
    candidate_texts = texts.selectExpr("text", "length(text) AS size").join(
        candidate_lengths, "size", "left_semi"
    )
    text_signatures = _generate_edit_signatures(
        repartition_for_fanout(candidate_texts, "text"), "text"
    )
    name_signatures = _generate_edit_signatures(distinct_names, "name")
    candidate_pairs = text_signatures.join(
        name_signatures.hint("merge"), ["cut", "place"]
    )
    edited_text_expr = (
        "overlay(text PLACING name_piece FROM place + 1 FOR length(text_piece))"
    )
    matches = candidate_pairs.filter(
        f"levenshtein(text_piece, name_piece, 1) = 1 AND name = {edited_text_expr}"
    )
    return matches.groupBy("text").agg(F.min("name").alias("suggestion"))


def prefix_anchor(text: Column) -> Column:
    """Return the prefix of a binary text that serves as its ``anchor`` lookup key."""
    width = coalesce(
        *[when(length(text) >= size, size) for size in reversed(ANCHOR_WIDTHS)]
    )
    return substr(text, lit(1), width).alias("anchor")


def explode_name_anchors(names: DataFrame) -> DataFrame:
    """Explode each lower-case ``name`` into one row per ``anchor`` and ``start``; add ``bytes``."""
    return (
        names.selectExpr("*", "binary(name) AS bytes")
        .withColumn("width", explode(lit(list(ANCHOR_WIDTHS))))
        .filter("width <= length(bytes)")
        .selectExpr("*", "explode(sequence(1, length(bytes) - width + 1)) AS start")
        .selectExpr("*", "substr(bytes, start, width) AS anchor")
    )


def _generate_candidate_substrings(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the name substrings (``text``) with the same prefix and length as a search text.

    Each position in a name is joined to the lengths of the texts whose prefix occurs there. The
    join is many-to-one, so its cost grows with the dictionary and with the texts, but not with
    their product. Positions are byte offsets, which unlike character offsets require no scan.
    """
    by_anchor = texts.selectExpr("binary(text) AS bytes").groupBy(
        prefix_anchor(col("bytes"))
    )
    anchors = materialize(by_anchor.agg(collect_set(length("bytes")).alias("lengths")))
    return (
        sparse_lookup_join(
            explode_name_anchors(normalize_names(names)), anchors, "anchor"
        )
        .selectExpr("*", "explode(lengths) AS size")
        .filter("start + size - 1 <= length(bytes)")
        .selectExpr("string(substr(bytes, start, size)) AS text", "name", "code")
    )


def _generate_edit_signatures(df: DataFrame, column: str) -> DataFrame:
    """Extract the segment at each possible edit position and hash the remaining prefix and suffix.

    Positions refer to the ``longer`` of two compared strings: this one, or one a character longer.
    """
    prefix_expr = f"left({column}, place)"
    suffix_expr = f"right({column}, longer - place - stretch)"
    segment_expr = (
        f"substr({column}, place + 1, stretch + size - longer) AS {column}_piece"
    )
    return (
        df.selectExpr(column, f"length({column}) AS size")
        .selectExpr("*", "explode(array(greatest(size, 1), size + 1)) AS longer")
        .selectExpr("*", f"int(ceil(longer / {MAX_EDIT_POSITIONS})) AS stretch")
        .selectExpr("*", "explode(sequence(0, longer - 1, stretch)) AS place")
        .selectExpr(
            column,
            "place",
            segment_expr,
            f"xxhash64(longer, {prefix_expr}, {suffix_expr}) AS cut",
        )
    )
