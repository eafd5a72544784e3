"""Cross-document substring deduplication using a compacted De Bruijn graph of words.

A window of k words is an edge from the node of its first k - 1 words to that of its last k - 1.

1. A prefilter on packed hashes drops the edges that occur only once, which is most of them.
2. The remaining edges form candidate passages in each document. Identical passages are deduplicated.
3. Grouping the passages' node visits finds the junctions: nodes that are not always entered and
   left by the same edges. Joining them back splits every passage into unitigs, the maximal
   nonbranching paths. A unitig always occurs in full, so one join compacts paths of any
   length (as in Minkin et al., "TwoPaCo", 2017).
4. Window hashes only generate candidates. Duplicates are confirmed from each unitig's source words.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, inline

from linkscout.llm.corpus import (
    content_hash,
    null_safe_join,
    map_texts,
    first_row_per_key,
    self_contained,
    staged,
)
from linkscout.llm.words import (
    HashedWords,
    span_coverage_mask,
    duplicate_mask,
    offsets,
    positions_within_groups,
    find_true_runs,
    split_batches,
    word_spans,
)

# Adjacent documents are grouped into blocks of about this many words. A word's coordinates are its
# block and its position in that block. Each row is keyed by the coordinates of its first word.
_BLOCK_WORDS = 1 << 18
_ROW = ["block", "position"]

# Target number of windows that one prefilter task sorts at a time.
_BUCKET_WINDOWS = 2_000_000

# A prefilter entry packs half of a window's hash into the high 32 bits and its position into the low.
_HALF = np.uint64(32)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove passages that also appear in an earlier document.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans`` per row.

    A word is removed if it lies in a run of ``window`` words that also occurs in a document with a
    smaller id. Runs are matched against the original input, and repeats within a document are kept.
    ``spans`` are the removed word ranges, end-exclusive. Whitespace between remaining words is kept.

    Null text stays null and has no words. Rows with a null id are excluded from matching. Rows that
    share an id are not matched against each other, so duplicate rows get the same result. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    input_df = docs.select("doc_id", "text", col("text").alias("original"))
    indexed_df = map_texts(
        input_df, _CoordinateAssigner(), "n_words bigint, block bigint, position bigint"
    )
    texts = staged(indexed_df.withColumnRenamed("original", "text"))
    marked_df = texts.join(
        _find_repeated_spans(texts, window), _ROW, "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "text AS original",
        "if(found IS NULL, NULL, text) AS text",
        "found",
    )
    added_schema = (
        "rest string, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"
    )
    deduped_df = map_texts(
        marked_df,
        lambda *columns: list(zip(*map(_remove_spans, *columns))),
        added_schema,
        "found",
    )
    return deduped_df.selectExpr(
        "doc_id", "nvl(rest, original) AS text", "n_words", "n_removed", "spans"
    )


@self_contained
def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """For each row with repeats, collect its [start, end] spans into ``found``; they may overlap."""
    occurrences_df = staged(
        _find_candidate_passages(texts, window).withColumn("content", content_hash())
    )
    distinct_df = first_row_per_key(occurrences_df, ["content"], "doc_id").selectExpr(
        "monotonically_increasing_id() AS passage", "content", "doc_id AS owner", "text"
    )
    passages_df = staged(distinct_df)
    unitigs_df = staged(_build_unitigs(passages_df, window))
    sources_df = unitigs_df.groupBy("words").agg(F.min("owner").alias("source"))
    duplicate_spans_df = (
        null_safe_join(unitigs_df, sources_df, "words")
        .filter("source < owner")
        .groupBy("passage")
        .agg(flatten(collect_list("spans")).alias("borrowed"))
    )
    passage_spans_df = passages_df.drop("text").join(
        duplicate_spans_df, "passage", "left"
    )
    spans_df = (
        occurrences_df.drop("text")
        .join(passage_spans_df, "content")
        .selectExpr(
            *_ROW,
            """explode(if(
            doc_id > owner,
            array(array(start, end)),
            transform(borrowed, span -> array(start + span[0], start + span[1]))
        )) AS span""",
        )
    )
    return spans_df.groupBy(*_ROW).agg(collect_list("span").alias("found"))


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Find each row's maximal ``start`` to ``end`` ranges where every window may be a duplicate."""
    eligible_df = texts.filter(f"doc_id IS NOT NULL AND n_words >= {window}")
    eligible_df = eligible_df.withColumn("text", col("text").cast("binary"))
    total_words = eligible_df.agg(F.sum("n_words")).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(4 * shuffle_partitions, total_words // _BUCKET_WINDOWS)
    entries_df = eligible_df.mapInArrow(
        partial(_bucket_window_hashes, window=window, buckets=buckets),
        "bucket bigint, block bigint, entries binary",
    )
    duplicates_df = entries_df.groupBy("bucket").applyInArrow(
        _find_duplicate_hashes, "block bigint, positions binary"
    )
    cogrouped = eligible_df.groupBy("block").cogroup(
        staged(duplicates_df).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda rows, marked_windows: _extract_marked_passages(
            rows, marked_windows, window
        ),
        "doc_id bigint, block bigint, position bigint, start bigint, end bigint, text binary",
    ).withColumn("text", col("text").cast("string"))


def _build_unitigs(passages: DataFrame, window: int) -> DataFrame:
    """Return one row per passage and unitig, with the SHA-256 of its ``words`` and its ``spans``."""
    visits_df = passages.select("passage", col("text").cast("binary")).mapInArrow(
        partial(_emit_node_visits, window=window),
        "passage bigint, place bigint, node bigint, edge_in bigint, edge_out bigint",
    )
    is_junction = expr(
        "min(edge_in) != max(edge_in) OR min(edge_out) != max(edge_out) AS branches"
    )
    junctions_df = staged(
        visits_df.groupBy("node").agg(is_junction).filter("branches").select("node")
    )
    junction_visits_df = visits_df.join(junctions_df, "node", "left_semi")
    split_points_df = junction_visits_df.groupBy("passage").agg(
        collect_list("place").alias("cuts")
    )

    def extract_unitigs(
        texts: list[bytes], split_points: list[list[int] | None]
    ) -> list[list]:
        return [
            [_read_unitigs(*passage, window) for passage in zip(texts, split_points)]
        ]

    paths_df = passages.select("passage", "owner", "text").join(
        split_points_df, "passage", "left"
    )
    added_schema = "unitigs array<struct<words: binary, spans: array<array<bigint>>>>"
    return map_texts(paths_df, extract_unitigs, added_schema, "cuts").select(
        "passage", "owner", inline("unitigs")
    )


class _CoordinateAssigner:
    """Counts the words in a task's texts and assigns each a globally unique (block, position)."""

    def __init__(self) -> None:
        self.used = 0

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, _ = word_spans(b" ".join(texts))
        counts = np.diff(
            np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
        )
        bounds = self.used + offsets(counts + 1)
        self.used = bounds[-1]
        blocks, positions = np.divmod(bounds[:-1], _BLOCK_WORDS)
        return counts, blocks + (TaskContext.get().partitionId() << 32), positions


def _bucket_window_hashes(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition all windows into buckets as packed eight-byte entries.

    When a window is duplicated within a block, only one occurrence goes to its hash bucket. All of
    the occurrences also go to a bucket salted by block, so a hot window does not cause skew.
    """
    for batch in batches:
        block_groups = np.unique(
            batch["block"].to_numpy(), return_index=True, return_counts=True
        )
        for block, first_row, num_rows in zip(*block_groups):
            rows = batch.slice(first_row, num_rows)
            hashes, counts = HashedWords(rows["text"].to_pylist()).windows(window)
            positions = np.repeat(
                rows["position"].to_numpy(), counts
            ) + positions_within_groups(counts)
            order = np.argsort(hashes)
            hashes = hashes[order]
            entries = hashes << _HALF | positions[order].view(np.uint64)
            bucket_ids = ((hashes >> _HALF) * np.uint64(buckets) >> _HALF).view(
                np.int64
            )
            is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            for mask, salt in ((is_first, 0), (duplicate_mask(hashes), block)):
                keys, packed = _pack_runs(bucket_ids[mask], entries[mask])
                columns = [(keys + salt) % buckets, np.full(len(keys), block), packed]
                yield pa.record_batch(columns, names=["bucket", "block", "entries"])


def _find_duplicate_hashes(bucket: pa.Table) -> pa.Table:
    """Return the coordinates of the entries whose hash occurs more than once in a bucket."""
    packed = bucket["entries"].to_pylist()
    entries = np.frombuffer(b"".join(packed), np.uint64)
    sorted_keys = np.sort(
        entries >> _HALF << _HALF | np.arange(len(entries), dtype=np.uint64)
    )
    duplicate_indices = np.sort(
        sorted_keys[duplicate_mask(sorted_keys >> _HALF)].astype(np.uint32)
    )
    row_indices = np.searchsorted(
        np.cumsum([len(row) // 8 for row in packed]), duplicate_indices, "right"
    )
    columns = _pack_runs(
        bucket["block"].to_numpy()[row_indices],
        entries[duplicate_indices].astype(np.uint32),
    )
    return pa.table(list(columns), names=["block", "positions"])


def _pack_runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the key and the packed value bytes for each run of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    bounds = (np.append(starts, len(keys)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(values)]
    return keys[starts], pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _extract_marked_passages(
    rows: pa.Table, marked_windows: pa.Table, window: int
) -> pa.Table:
    """Extract one passage per run of consecutive marked windows from the rows of a block."""
    rows = rows.sort_by("position")
    positions = rows["position"].to_numpy()
    counts = rows["n_words"].to_numpy()
    is_marked = np.zeros(positions[-1] + counts[-1], bool)
    is_marked[
        np.frombuffer(b"".join(marked_windows["positions"].to_pylist()), np.uint32)
    ] = True
    run_starts, run_ends = find_true_runs(is_marked)
    row_indices = np.searchsorted(positions, run_starts, "right") - 1
    starts = run_starts - positions[row_indices]
    ends = run_ends - positions[row_indices] + window - 1

    joined = b" ".join(rows["text"].to_pylist())
    word_starts, word_ends = word_spans(joined)
    word_offsets = offsets(counts)[row_indices]
    byte_ranges = zip(
        word_starts[word_offsets + starts], word_ends[word_offsets + ends - 1]
    )
    texts = pa.array([joined[start:end] for start, end in byte_ranges], pa.binary())
    key_columns = {
        name: rows[name].take(row_indices).cast(pa.int64())
        for name in ("doc_id", *_ROW)
    }
    return pa.table({**key_columns, "start": starts, "end": ends, "text": texts})


def _emit_node_visits(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's nodes with their incoming and outgoing edges (0 if there is none)."""
    for batch in split_batches(batches, "text"):
        words = HashedWords(batch["text"].to_pylist())
        (nodes, node_counts), (edges, edge_counts) = words.windows(
            window - 1
        ), words.windows(window)
        edges = edges.view(np.int64)
        bounds = offsets(edge_counts)
        yield pa.record_batch(
            {
                "passage": np.repeat(batch["passage"].to_numpy(), node_counts),
                "place": positions_within_groups(node_counts),
                "node": nodes.view(np.int64),
                "edge_in": np.insert(edges, bounds[:-1], 0),
                "edge_out": np.insert(edges, bounds[1:], 0),
            }
        )


def _read_unitigs(
    text: bytes, split_points: list[int] | None, window: int
) -> list[tuple]:
    words = text.split()
    spans_by_unitig = defaultdict(list)
    for first_node, last_node in pairwise(
        sorted({0, *(split_points or []), len(words) - window + 1})
    ):
        end = last_node + window - 1
        spans_by_unitig[b" ".join(words[first_node:end])].append([first_node, end])
    return [
        (hashlib.sha256(unitig).digest(), spans)
        for unitig, spans in spans_by_unitig.items()
    ]


def _remove_spans(
    text: bytes, found: list[list[int]] | None
) -> tuple[str | None, int, list[tuple]]:
    """Return the text without the ``found`` spans, the removed word count, and the merged spans."""
    if found is None:
        return None, 0, []
    word_starts = np.append(word_spans(text)[0], len(text))
    starts, ends = find_true_runs(
        span_coverage_mask(*np.array(found).T, len(word_starts) - 1)
    )
    retained_ranges = zip([0, *word_starts[ends]], [*word_starts[starts], len(text)])
    remaining_text = b"".join(text[start:end] for start, end in retained_ranges)
    return (
        remaining_text.decode(errors="replace"),
        (ends - starts).sum(),
        list(zip(starts, ends)),
    )
