"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    equal_null,
    explode,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from linkscout.llm.corpus import (
    to_keyed_structs,
    content_hash,
    null_safe_join,
    map_texts,
    first_row_per_key,
    row_key,
    self_contained,
    staged,
)
from linkscout.llm.groups import TILE, find_linked_groups, with_group_minimum
from linkscout.llm.words import HashedWords, mix64, offsets

# Shingles per batch when computing a signature. Their permuted values should fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity criteria and LSH recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text is treated as a single shingle.
        threshold: Minimum Jaccard similarity between two shingle sets.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no band.
        max_coordinates: Maximum signature length. Longer signatures allow more selective bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    max_coordinates: int = 384

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator()

    def banding(self) -> tuple[int, int]:
        """Return (number of bands, rows per band), using the most rows that meet the miss rate."""
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs a word per shingle and a threshold in (0, 1]"
            )
        for rows in range(self.max_coordinates, 0, -1):
            miss_prob = 1 - self.threshold**rows
            if miss_prob ** (self.max_coordinates // rows) <= self.miss_rate:
                return (
                    math.ceil(math.log(self.miss_rate, miss_prob)) if miss_prob else 1
                ), rows
        raise ValueError(f"{self} needs more coordinates to meet its miss rate")


@dataclass
class CirculantMinHash:
    """Computes MinHash signatures from only two permutations (Li and Li, "C-MinHash", 2022).

    Shingles are hashed into ``universe`` positions. The first permutation shuffles the positions,
    and the second, circularly shifted by k, gives coordinate k. All values for one shingle are
    therefore a single contiguous slice of the second permutation.
    """

    coordinates: int
    universe: int = 1 << 20
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial permutation and the circulant permutation."""
        rng = np.random.default_rng(self.seed)
        return tuple(rng.permutation(self.universe).astype(np.int32) for _ in range(2))

    @cached_property
    def _shifts(self) -> np.ndarray:
        wrapped = np.resize(self.permutations[1], self.universe + self.coordinates)
        return sliding_window_view(wrapped, self.coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of 64-bit shingle hashes."""
        permuted = self.permutations[0][shingles % np.uint64(self.universe)]
        min_hashes = np.full(self.coordinates, self.universe, np.int32)
        for start in range(0, len(permuted), _SHINGLE_BATCH_SIZE):
            values = self._shifts[permuted[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes


@self_contained
def near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are compared after ASCII lowercasing. ``component_id`` is the smallest id in the
    component, and rows with that id are marked ``kept``. Identical texts are deduplicated before
    banding, and every edge is verified on the full shingle sets, regardless of text length.

    A text that is null or has no words has no shingles or edges. Null ids are ignored when taking
    the minimum; a component with only null ids has a null ``component_id`` and is kept. Rows that
    share an id are each evaluated on their own text, so duplicate rows get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(row_key(), content_hash().alias("content"), "text")
    sketched = map_texts(
        texts, _Sketcher(similarity), "n_shingles bigint, bands array<bigint>"
    )
    sketches = staged(sketched.withColumn("doc_id", col("key.doc_id")))
    deduplicated = first_row_per_key(
        sketches.filter("n_shingles > 0"), ["content"], asc_nulls_last("doc_id")
    )
    node_id = monotonically_increasing_id().alias("node")
    nodes = staged(deduplicated.select(node_id, "content", "doc_id", "bands"))

    def load_nodes(node_ids: DataFrame) -> DataFrame:
        unique_texts = first_row_per_key(
            texts.select("content", col("text").cast("binary")), ["content"]
        )
        return unique_texts.join(nodes.join(node_ids, "node"), "content").select(
            "node", "bands", "text"
        )

    def find_edges(left: DataFrame, right: DataFrame) -> DataFrame:
        tiles = left.groupBy(*TILE).cogroup(right.groupBy(*TILE))
        return tiles.applyInArrow(
            lambda a, b: _verify_candidate_pairs(a, b, similarity), "a bigint, b bigint"
        )

    bucket_entries = nodes.select("node", explode("bands").alias("bucket"))
    roots = find_linked_groups(
        bucket_entries,
        load_nodes,
        find_edges,
        partial(_find_unmatchable_members, similarity=similarity),
    )
    min_ids = with_group_minimum(nodes.select("node", "doc_id"), roots, "doc_id").drop(
        "doc_id"
    )
    components = nodes.join(min_ids, "node", "left").selectExpr(
        "content", "nvl(minimum, doc_id) first"
    )
    return (
        sketches.join(staged(components), "content", "left")
        .selectExpr("key", "doc_id", "n_shingles", "nvl(first, doc_id) AS component_id")
        .withColumn("kept", equal_null("doc_id", "component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return the rows kept by ``near_duplicates`` with all columns, deduplicated by row key."""
    retained = near_duplicates(docs, similarity).filter("kept")
    deduplicated = first_row_per_key(
        to_keyed_structs(docs), ["key"], xxhash64(col("doc").cast("string"))
    )
    return deduplicated.join(retained, "key", "left_semi").select("doc.*")


class _Sketcher:
    """Computes the distinct shingle count and LSH band keys of each text."""

    def __init__(self, similarity: DocumentSimilarity):
        self.width = similarity.shingle_words
        self.bands, self.rows = similarity.banding()
        self.minhash = CirculantMinHash(self.bands * self.rows)

    def __call__(self, texts: list[bytes]) -> tuple[list[int], list[np.ndarray]]:
        shingle_sets = _hash_shingles(texts, self.width)
        signatures = np.array(
            [self.minhash.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        band_keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            band_keys = mix64(band_keys + signatures[:, row :: self.rows])
        return [len(shingles) for shingles in shingle_sets], list(
            band_keys.view(np.int64)
        )


def _hash_shingles(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text."""
    words = HashedWords([text.lower() for text in texts])
    all_hashes, counts = words.windows(width)
    hashes_by_text = [
        np.sort(hashes) for hashes in np.split(all_hashes, offsets(counts)[1:-1])
    ]
    for short_idx in np.flatnonzero((counts == 0) & (words.counts > 0)):
        hashes_by_text[short_idx], _ = HashedWords([texts[short_idx].lower()]).windows(
            words.counts[short_idx]
        )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in hashes_by_text
    ]


def _find_unmatchable_members(
    members: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Find members with too many unshared shingles to reach the threshold with any other member.

    This prunes documents that only have a long passage in common, in linear time.
    """

    def hash_to_int64(texts: list[bytes]) -> list[list[np.ndarray]]:
        return [
            [
                hashes.view(np.int64)
                for hashes in _hash_shingles(texts, similarity.shingle_words)
            ]
        ]

    unique_nodes = first_row_per_key(members.select("node", "text"), ["node"])
    shingle_sets = map_texts(unique_nodes, hash_to_int64, "shingles array<bigint>")
    exploded = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) shingle"
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        count("*"), F.min("node"), F.min("size")
    )
    unshared = shingle_stats.toDF("shingle", "holders", "node", "size").filter(
        "holders = 1"
    )
    unshared_counts = unshared.groupBy("node", "size").agg(count("*").alias("own"))
    member_stats = staged(
        members.select("pivot", "node")
        .join(unshared_counts, "node", "left")
        .fillna(0, "own")
    )
    min_unshared = member_stats.groupBy("pivot").agg(F.min("own").alias("fewest"))
    max_intersection = expr("size - own")
    min_union = expr("size + fewest")
    threshold = similarity.ratio
    is_unmatchable = (
        max_intersection * threshold.denominator < min_union * threshold.numerator
    )
    return (
        null_safe_join(member_stats, min_unshared, "pivot")
        .filter(is_unmatchable)
        .select("pivot", "node")
    )


def _verify_candidate_pairs(
    left: pa.Table, right: pa.Table, similarity: DocumentSimilarity
) -> pa.Table:
    """Return a spanning forest of the pairs in a tile that share a band and meet the threshold."""
    tile = pa.concat_tables([left, right.select(left.column_names).cast(left.schema)])
    roots = tile["root"].to_numpy().copy()
    ranks = tile["turn"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    shingle_ids: dict[tuple, int] = {}
    width = similarity.shingle_words
    shingle_sets = [
        _encode_shingles(text, width, shingle_ids) for text in tile["text"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    threshold = similarity.ratio
    is_right = np.arange(len(tile)) >= len(left)

    edges = []
    for i in range(len(left)):
        is_eligible = is_right & (ranks > ranks[i]) & (roots != roots[i])
        candidates = np.flatnonzero(is_eligible & (bands == bands[i]).any(axis=1))
        if not len(candidates):
            continue
        in_left_doc = np.zeros(len(shingle_ids), bool)
        in_left_doc[shingle_sets[i]] = True
        is_shared = in_left_doc[np.concatenate([shingle_sets[j] for j in candidates])]
        intersection = np.add.reduceat(
            is_shared, offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[i] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        for root in np.unique(roots[matches]):
            edges.append((roots[i], root))
            roots[roots == root] = roots[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _encode_shingles(
    text: bytes, width: int, shingle_ids: dict[tuple, int]
) -> np.ndarray:
    """Dictionary-encode a text's distinct shingles by their words, avoiding hash collisions."""
    words = text.lower().split()
    shingles = set(zip(*[words[shift:] for shift in range(width)])) or {tuple(words)}
    return np.array(
        [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
    )
