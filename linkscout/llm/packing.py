"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan is computed from the length histogram (Krell et al., "Efficient sequence packing without
cross-contamination", 2021), so its size depends on the sequence length, not the corpus size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkscout.functions.columns import named, sortable_columns
from linkscout.llm.corpus import map_texts, staged
from linkscout.llm.vocabularies import ID_BYTES, ByteBpeVocabulary
from linkscout.operators.ordering import with_global_rank
from linkscout.operators.skew import with_join_hint

# The layout of a sequence as (chunk length, chunk count) pairs, longest first.
Pattern = tuple[tuple[int, int], ...]

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame, vocabulary: ByteBpeVocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens`` for each chunk. ``ids``
    holds little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Each
    row is chunked independently, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    end_token = end_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = capacity * ID_BYTES

    def encode_and_chunk(texts: list[bytes]) -> tuple[list[int], list[list[bytes]]]:
        encoded = [ids.tobytes() + end_token for ids in vocabulary.encode(texts)]
        chunks = [
            [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
            for ids in encoded
        ]
        return [len(ids) // ID_BYTES for ids in encoded], chunks

    chunked = map_texts(
        docs.select("doc_id", "text"),
        encode_and_chunk,
        "doc_tokens bigint, pieces array<binary>",
    )
    return chunked.select("*", posexplode("pieces").alias("piece", "ids")).selectExpr(
        "doc_id",
        f"bigint(piece) * {capacity} AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
        "doc_tokens",
    )


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps.

    Chunks of equal length are assigned to slots by a hash of their other columns, so the result is
    deterministic and each duplicate row gets its own slot. Those columns are shuffled only once
    and passed through, except that an existing ``sequence_id`` or ``offset`` is replaced. Empty
    input returns no rows.

    Raises:
        ValueError: If any length is null or outside the range 1 to ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    tiebreaker = xxhash64(*map(named, sortable_columns(chunks))).alias("tie")
    row_id = monotonically_increasing_id().alias("number")
    indexed_chunks = staged(
        chunks.select(row_id, "length", tiebreaker, struct("*").alias("piece")), "zstd"
    )
    chunk_lengths = indexed_chunks.drop("piece")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunk_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = list(_generate_slots(shortest_pack_first(histogram, capacity), histogram))
    columns = [
        pa.array([slot[i] for slot in slots], pa.int64())
        for i in range(len(_SLOT_COLUMNS))
    ]
    plan = chunks.sparkSession.createDataFrame(pa.table(columns, names=_SLOT_COLUMNS))
    assignments = (
        with_global_rank(chunk_lengths, ["length", "tie"])
        .join(with_join_hint(plan, len(slots)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "number",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )
    return indexed_chunks.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with ``ids`` and start ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity) * ID_BYTES
    )
    padded = call_function("rpad", ids, n_bytes.cast("int"), padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[Pattern, int]:
    """Compute the number of sequences for each packing pattern.

    Chunks are added, longest first, to the shortest pack. Sequences with the same pattern are
    filled in one step, so the running time does not depend on the counts.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            n_assigned = min(count, remaining)
            remaining -= n_assigned
            if n_assigned < count:
                heapq.heappush(packs, (pack_length, pattern, count - n_assigned))
            extended = dict(pattern)
            extended[length] = extended.get(length, 0) + 1
            heapq.heappush(
                packs, (pack_length + length, tuple(extended.items()), n_assigned)
            )
        while remaining:
            repeats = min(capacity // length, remaining)
            n_new_packs, remaining = divmod(remaining, repeats)
            heapq.heappush(packs, (repeats * length, ((length, repeats),), n_new_packs))
    patterns: Counter[Pattern] = Counter()
    for _, pattern, count in packs:
        patterns[pattern] += count
    return dict(sorted(patterns.items(), reverse=True))


def _generate_slots(
    patterns: Mapping[Pattern, int], histogram: Mapping[int, int]
) -> Iterator[tuple]:
    """Yield a ``_SLOT_COLUMNS`` tuple with the chunk rank range for each length in each pattern."""
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=1)))
    sequence_id = 0
    for pattern, count in patterns.items():
        offset = 0
        for length, repeats in pattern:
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            yield length, first_rank, next_rank[length], repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += count
