"""Fuzzy line deduplication by SimHash and edit distance, using only DataFrame functions.

SimHash blocking resolves large groups of near-duplicates without enumerating their pairs. An
exhaustive search then finds all remaining links between groups, so the result does not depend on
the hashes.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    substr,
    transform,
    trim,
    when,
    zip_with,
)

from linkscout.functions.columns import evaluate_once
from linkscout.llm.corpus import (
    to_keyed_structs,
    first_row_per_key,
    row_key,
    self_contained,
    staged,
)
from linkscout.llm.edit_candidates import max_allowed_edits, candidate_pairs
from linkscout.llm.groups import (
    TILE,
    connected_components,
    find_linked_groups,
    with_group_minimum,
)
from linkscout.operators.skew import with_join_hint, repartition_for_fanout

# Each 64-bit sum packs the vote counters for four SimHash bits into 11-bit lanes. Votes of +1 and
# -1 mostly cancel, so a lane supports about 100,000 distinct bigrams. Beyond that it overflows into
# the next lane, in the same way for similar lines. The sum itself cannot overflow.
_LANES, _LANE_BITS = 4, 11
_LANE_ONES = sum(1 << lane * _LANE_BITS for lane in range(_LANES))

# Match a run of separators from its first non-space character. Excluding a-z first is faster.
_SEPARATOR = r"[^\p{L}\p{N}\p{M}]"
_IRREGULAR_SEPARATOR = f"[[^ {string.ascii_lowercase}]&&{_SEPARATOR}]{_SEPARATOR}*"

# Part length and banded Levenshtein edit limit for the fast-path comparisons of long lines.
_PART_CHARS, _FEW_EDITS = 256, 24

# Maximum line length for the missing-chunk prefilter, and the chunk length it uses.
_SHORT_CHARS, _CHUNK_CHARS = 1024, 5

# Lines with too few words for their SimHash blocks are split into tokens of this length instead.
_PIECE_CHARS = 3


@dataclass(frozen=True)
class LineSimilarity:
    """Settings for matching normalised lines as duplicates. Only ``threshold`` affects the result.

    Attributes:
        threshold: minimum value of 1 - edit distance / length of the longer line.
        blocks: number of SimHash blocks. Lines that share a block are compared, which by the
            pigeonhole principle includes all pairs with a Hamming distance below ``blocks``.
        block_bits: bits per block, a multiple of 4 up to 44. Unrelated lines rarely collide as long
            as ``2 ** block_bits`` is well above the number of distinct lines.
        min_voters: minimum number of tokens that must contribute to a block that skips a section.
    """

    threshold: float = 0.9
    blocks: int = 4
    block_bits: int = 32
    min_voters: int = 6

    def __post_init__(self) -> None:
        valid_widths = range(_LANES, _LANES * _LANE_BITS + 1, _LANES)
        if not 1 <= self.blocks <= 63 or self.block_bits not in valid_widths:
            raise ValueError(f"{self} needs 1 to 63 blocks of 4, 8, ... or 44 bits")
        if not 0 < self.threshold <= 1:
            raise ValueError(f"{self} needs a threshold above 0 and up to 1")


def normalise_line(line: Column | str) -> Column:
    """Lowercase a line and join its runs of letters and digits with single spaces."""

    def collapse_spaces(text: Column) -> Column:
        return when(text.contains("  "), regexp_replace(text, "  +", " ")).otherwise(
            text
        )

    spaced = regexp_replace(lower(line), _IRREGULAR_SEPARATOR, " ")
    return trim(evaluate_once(spaced, collapse_spaces))


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines within and across documents.

    Texts are split on line feeds. Identical and similar lines form connected components, and only
    the first occurrence in each is kept, ordered by ``doc_id`` and then by line number.

    Lines without letters or digits are always kept. A null text stays null and has no lines. Null
    IDs sort last, rows with the same ID are ordered by a hash of their text, and duplicate rows get
    the same result. Lines are compared in full regardless of length. Empty input returns no rows.

    Returns:
        One row per input row, with the original ``doc`` struct, the deduplicated ``text``,
        ``n_lines``, ``n_removed`` and ``emptied``. A row is ``emptied`` if lines were removed and
        no remaining line contains a letter or digit.
    """
    keyed_docs = to_keyed_structs(docs).join(
        _find_retained_lines(docs, similarity), "key", "left"
    )
    retained_indices = coalesce("kept", array().cast("array<int>"))
    lines = split("doc.text", "\n")
    retained_lines = evaluate_once(
        lines, lambda all_lines: transform(retained_indices, lambda i: all_lines[i])
    )
    docs_with_counts = keyed_docs.withColumn(
        "n_lines", coalesce(array_size(lines), lit(0)).cast("bigint")
    )
    num_removed = col("n_lines") - size(retained_indices)
    text = when(num_removed > 0, array_join(retained_lines, "\n")).otherwise(
        col("doc.text")
    )
    return docs_with_counts.select(
        "doc",
        text.alias("text"),
        "n_lines",
        num_removed.alias("n_removed"),
        ((num_removed > 0) & expr("has_words IS NOT TRUE")).alias("emptied"),
    )


def simhash(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace the normalised ``text`` with the SimHash ``blocks`` of its distinct word bigrams.

    A line is split into as many sections as there are blocks, and each block skips one section.
    Changing one word flips many bits for a short line, but the block that skips it is unaffected.

    The remaining columns must uniquely identify a line.
    """
    key_columns = [name for name in lines.columns if name != "text"]
    blocks = range(similarity.blocks)
    shifts = range(similarity.block_bits // _LANES)
    set_bit_counts = [
        expr(f"sum(shiftright(hash, {s}) & {_LANE_ONES}) AS ones_{s}") for s in shifts
    ]
    # Pre-aggregate bigrams with the same block mask so they are counted once, not once per block.
    features_by_mask = _extract_simhash_features(
        lines, key_columns, similarity
    ).groupBy(*key_columns, "ballot")
    partial_counts = features_by_mask.agg(
        expr(f"count(*) * {_LANE_ONES} AS voters"), *set_bit_counts
    )
    vote_sums = [
        expr(f"sum(getbit(ballot, {b}) * (2 * ones_{s} - voters)) AS votes_{b}_{s}")
        for b in blocks
        for s in shifts
    ]

    def build_majority_bits_sql(block: int, shift: int) -> str:
        # The bias sets a lane's top bit if and only if its vote total is positive.
        biased = f"votes_{block}_{shift} + {_LANE_ONES * (2 ** (_LANE_BITS - 1) - 1)}"
        return (
            f"shiftleft(shiftright({biased}, {_LANE_BITS - 1}) & {_LANE_ONES}, {shift})"
        )

    block_exprs = [
        " | ".join(
            [
                f"{b << _LANES * _LANE_BITS}L",
                *[build_majority_bits_sql(b, s) for s in shifts],
            ]
        )
        for b in blocks
    ]
    vote_totals = partial_counts.groupBy(*key_columns).agg(*vote_sums)
    return vote_totals.selectExpr(
        *key_columns, f"array({', '.join(block_exprs)}) AS blocks"
    )


def is_edit_similar(left: Column, right: Column, threshold: float) -> Column:
    """Return whether 1 - edit distance / length of the longer text is at least ``threshold``.

    Exact edit distance takes quadratic time, so the common prefix and suffix are stripped, which
    preserves the distance, and cheaper bounds are checked first. The lower bounds are the length
    difference and the number of chunks of one text missing from the other. The upper bounds are
    the costs of rewriting the remainder in full, word by word, or part by part.
    """
    max_length = greatest(length(left), length(right))
    max_edits = max_allowed_edits(max_length, threshold)

    def is_within_max_edits(pair: Column) -> Column:
        texts = pair[0], pair[1]
        stripped_length = greatest(*map(length, texts))
        words = [split(text, " ") for text in texts]
        parts = [
            regexp_extract_all(text, lit(f"(?s).{{1,{_PART_CHARS}}}"), 0)
            for text in texts
        ]

        def is_within_distance(limit: Column) -> Column:
            return call_function("levenshtein", *texts, limit) >= 0

        return (
            (stripped_length <= max_edits)
            | (_piecewise_distance(*words) <= max_edits)
            | (
                (stripped_length > 16 * _PART_CHARS)
                & (_piecewise_distance(*parts) <= max_edits)
            )
            | ((max_edits > 2 * _FEW_EDITS) & is_within_distance(lit(_FEW_EDITS)))
            | is_within_distance(max_edits)
        )

    stripped_pair = evaluate_once(
        evaluate_once(array(left, right), _strip_common_prefix_and_reverse),
        _strip_common_prefix_and_reverse,
    )
    fails_length_filter = F.abs(length(left) - length(right)) > max_edits
    fails_chunk_filter = (max_length <= _SHORT_CHARS) & (
        _count_missing_chunks(left, right) > max_edits
    )
    return when(fails_length_filter | fails_chunk_filter, False).otherwise(
        evaluate_once(stripped_pair, is_within_max_edits)
    )


def _count_missing_chunks(left: Column, right: Column) -> Column:
    """Count the non-overlapping chunks of ``left`` that do not occur in ``right``.

    Each edit changes at most one chunk, so this is a lower bound on the edit distance.
    """
    chunks = regexp_extract_all(left, lit(f"(?s).{{{_CHUNK_CHARS}}}"), 0)
    return size(F.filter(chunks, lambda chunk: ~right.contains(chunk)))


def _strip_common_prefix_and_reverse(texts: Column) -> Column:
    """Strip the common prefix of two texts, found by binary search, and reverse both remainders."""

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        next_length = prefix_length + call_function("shiftleft", lit(1), bit)
        return when(
            F.left(texts[0], next_length) == F.left(texts[1], next_length), next_length
        ).otherwise(prefix_length)

    def reverse_suffixes(prefix_length: Column) -> Column:
        return transform(texts, lambda text: reverse(substr(text, prefix_length + 1)))

    bits = sequence(log2(octet_length(texts[0]) + 1).cast("int"), lit(0))
    return aggregate(bits, lit(0), extend_prefix, reverse_suffixes)


def _extract_simhash_features(
    lines: DataFrame, key_columns: list[str], similarity: LineSimilarity
) -> DataFrame:
    """Return each bigram's ``hash`` and a bitmask (``ballot``) of the blocks it contributes to.

    Only a bigram's first occurrence in a line counts, so repeated phrases cannot dominate the hash.
    """
    num_blocks = similarity.blocks
    sections_per_block = similarity.blocks - 1

    def has_enough_tokens(column: str) -> str:
        return f"size({column}) div {num_blocks} * {sections_per_block} >= {max(similarity.min_voters, 1)}"

    def build_block_bit_sql(block: int) -> str:
        # Index from both ends so a block's features mostly stay the same when a word is added or
        # removed.
        before = f"at < section * {block}"
        after = f"at > size(pairs) - section * {sections_per_block - block}"
        return f"if(section = 0 OR {before} OR {after}, {1 << block}, 0)"

    char_tokens_sql = f"regexp_extract_all(text, '.{{1,{_PIECE_CHARS}}}', 0)"
    bigrams_sql = "transform(units, (unit, at) -> xxhash64(get(units, at - 1), unit))"
    block_mask_sql = " + ".join(map(build_block_bit_sql, range(num_blocks)))
    return (
        lines.withColumn("words", split("text", " "))
        .selectExpr(
            *key_columns,
            f"if({has_enough_tokens('words')}, words, {char_tokens_sql}) AS units",
        )
        .selectExpr(*key_columns, f"array_distinct({bigrams_sql}) AS pairs")
        .selectExpr(
            "*",
            f"if({has_enough_tokens('pairs')}, size(pairs) div {num_blocks}, 0) AS section",
        )
        .selectExpr("*", "posexplode_outer(pairs) AS (at, hash)")
        .selectExpr(*key_columns, "hash", f"{block_mask_sql} AS ballot")
    )


def _piecewise_distance(left_pieces: Column, right_pieces: Column) -> Column:
    """Return an upper bound on the edit distance by summing the costs of aligned pieces.

    An unpaired piece costs one extra edit to allow for its separator.
    """

    def compute_edit_cost(left: Column, right: Column) -> Column:
        rewrite_cost = greatest(length(left), length(right)) + 1
        exact_distance = when(rewrite_cost <= _PART_CHARS + 1, levenshtein(left, right))
        return when(left == right, 0).otherwise(coalesce(exact_distance, rewrite_cost))

    return aggregate(
        zip_with(left_pieces, right_pieces, compute_edit_cost),
        lit(0),
        lambda acc, cost: acc + cost,
    )


@self_contained
def _find_retained_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return retained line numbers (``kept``) per document ``key``, and whether any ``has_words``."""
    first_occurrences = _first_occurrences(docs.select(row_key(), "text")).selectExpr(
        "monotonically_increasing_id() AS node",
        "struct(doc_id, version) AS key",
        "line",
        "has_words",
        "text",
        "length(text) AS size",
    )
    nodes = staged(first_occurrences, compression="zstd")
    lines = nodes.filter("has_words").select("node", "text", "size")
    roots = _complete_groups(
        lines, _simhash_groups(lines, similarity), similarity.threshold
    )
    sort_keys = nodes.selectExpr(
        "node", "struct(key.doc_id IS NULL AS last, key, line) AS place"
    )
    duplicates = with_group_minimum(sort_keys, roots, "place").filter(
        "place != minimum"
    )
    return (
        nodes.join(duplicates, "node", "left_anti")
        .groupBy("key")
        .agg(
            expr("sort_array(collect_list(line)) AS kept"),
            expr("any(has_words) has_words"),
        )
    )


@self_contained
def _simhash_groups(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Group similar lines that share a SimHash block, returning (``node``, ``root``) rows."""
    texts = lines.select("node", "text")
    signatures = staged(simhash(texts.repartition("node"), similarity))

    def load_nodes(nodes: DataFrame) -> DataFrame:
        return staged(signatures.join(nodes, "node").join(texts, "node"))

    def find_links(left: DataFrame, right: DataFrame) -> DataFrame:
        is_candidate = expr(
            "a.turn < b.turn AND a.root != b.root AND arrays_overlap(a.blocks, b.blocks)"
        )
        is_similar = is_edit_similar(col("a.text"), col("b.text"), similarity.threshold)
        pairs = left.alias("a").join(right.alias("b").hint("merge"), TILE)
        return pairs.filter(is_candidate & is_similar).select("a.root", "b.root")

    return find_linked_groups(
        signatures.select("node", explode("blocks").alias("bucket")),
        load_nodes,
        find_links,
    )


@self_contained
def _complete_groups(lines: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """Merge and extend the groups in ``roots`` so every pair of similar ``lines`` is connected."""

    def with_root(
        df: DataFrame, known_roots: DataFrame, node_column: str, root_column: str
    ) -> DataFrame:
        joined = df.join(
            known_roots.toDF(node_column, root_column), node_column, "left"
        )
        return joined.withColumn(root_column, coalesce(root_column, node_column))

    texts = with_root(lines, with_join_hint(roots, roots.count()), "node", "root")
    pairs = candidate_pairs(texts, threshold)
    candidate_nodes = pairs.selectExpr("explode(array(node, other)) AS node").distinct()
    candidate_texts = staged(lines.join(candidate_nodes, "node").select("node", "text"))

    def verify_and_merge(known_roots: DataFrame, candidates: DataFrame) -> DataFrame:
        text_pairs = candidates.join(candidate_texts, "node").join(
            candidate_texts.toDF("other", "other_text"), "other"
        )
        is_similar = is_edit_similar(col("text"), col("other_text"), threshold).alias(
            "similar"
        )
        # Materialise the comparison as a column. As a filter, it would be pushed down into the join
        # and run before the repartition.
        compared = staged(
            repartition_for_fanout(text_pairs, "node", "other").select(
                "node", "other", is_similar
            )
        )
        return connected_components(
            compared.filter("similar").select("node", "other").union(known_roots)
        )

    # Checking one candidate per line connects most of a large group, so its other pairs can be
    # skipped.
    initial_pairs = staged(pairs.groupBy("node").agg(F.min("other").alias("other")))
    roots = verify_and_merge(roots, initial_pairs)
    remaining = pairs.join(initial_pairs, ["node", "other"], "left_anti")
    remaining = with_root(
        with_root(remaining, roots, "node", "root"), roots, "other", "other_root"
    )
    return verify_and_merge(
        roots, remaining.filter("root != other_root").select("node", "other")
    )


def _first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each normalised line, plus every line without words."""
    lines = texts.select("key.*", posexplode(split("text", "\n")).alias("line", "text"))
    dedup_key_sql = "if(text = '', concat_ws('#', '', doc_id, version, line), text)"
    hashed = lines.withColumn("text", normalise_line("text")).selectExpr(
        "*",
        f"xxhash64({dedup_key_sql}) AS high",
        f"xxhash64(1, {dedup_key_sql}) AS low",
    )
    deduplicated = first_row_per_key(
        hashed, ["high", "low"], asc_nulls_last("doc_id"), "version", "line"
    )
    return deduplicated.withColumn("has_words", col("text") != "")
