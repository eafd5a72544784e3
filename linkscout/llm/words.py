"""Vectorized tokenization and word n-gram hashing of text batches, using NumPy within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at once; the working arrays use about 20x as much memory.
BATCH_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``BATCH_BYTES`` in ``text_col``."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        slice_ids = offsets(sizes)[:-1] // BATCH_BYTES
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each item's index within its group, given consecutive group sizes."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one span."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offset of each word."""
    data = np.frombuffer(text, np.uint8)
    return find_true_runs((data != 32) & (data - np.uint8(9) > 4))


class HashedWords:
    """The 64-bit word ``hashes`` and per-text word ``counts`` for a batch of UTF-8 texts."""

    def __init__(self, texts: Sequence[bytes]):
        buffer = b" ".join([*texts, b" " * 8])
        starts, ends = word_spans(buffer)
        lengths = ends - starts
        self.counts = np.diff(
            np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
        )

        # Read each word in 8-byte chunks, shifting the last to discard bytes past the word's end.
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = positions_within_groups(chunk_counts) << 3
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        chunks = chunks[np.repeat(starts, chunk_counts) + chunk_offsets]
        chunks <<= (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        prefix_sums = np.cumsum(
            mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)
        )
        self.hashes = np.diff(
            prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
        )

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams within each text, and the n-gram count per text."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        ngram_hashes = np.zeros(max(len(self.hashes) - ngram_size + 1, 0), np.uint64)
        for shift in range(ngram_size):
            ngram_hashes *= _GOLDEN_GAMMA
            ngram_hashes += self.hashes[shift : shift + len(ngram_hashes)]
        return (
            mix64(
                ngram_hashes[
                    np.repeat(offsets(self.counts)[:-1], counts)
                    + positions_within_groups(counts)
                ]
            ),
            counts,
        )
