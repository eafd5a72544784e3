"""Exact top-k inner-product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001. Vectors are
hash-partitioned into shards, each with one sorted list per dimension, and every block of queries is
run against every shard. Early termination depends on the data: queries stop early when dimensions
are few or differ in scale, but scan nearly every row when there are many similar dimensions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from linkscout.llm.corpus import staged
from linkscout.operators.ordering import top_k_per_group
from linkscout.operators.skew import repartition_for_fanout

# Number of newly seen rows to score per batch.
_ROW_BATCH_SIZE = 512

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component to floor(scale * x); non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(embedding, quantise_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id. With ``skip_own``, rows that share the query's id are excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    vectors remain separate candidates, while duplicate queries are deduplicated. Distinct queries
    that share an id are ranked independently. Scores that overflow 64 bits are clamped to the
    largest magnitude that fits. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vector_counts_df = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id", "vector")
        .agg(least(count("*"), lit(k)))
    )
    vector_counts_df = staged(vector_counts_df.toDF("vec_id", "vector", "repeats"))
    unique_queries_df = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    unique_queries_df = staged(unique_queries_df)
    num_shards = max(math.ceil(vector_counts_df.count() / shard_rows), 1)
    num_blocks = max(math.ceil(unique_queries_df.count() / block_rows), 1)

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replicated_df = df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id, vector), {num_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )
        return repartition_for_fanout(replicated_df, "shard", "block").groupBy(
            "shard", "block"
        )

    candidates_df = vector_counts_df.selectExpr(
        "vec_id", "vector", "explode(sequence(1, repeats))"
    ).drop("col")
    tiles = partition_and_replicate(
        candidates_df, "shard", num_shards, "block", num_blocks
    ).cogroup(
        partition_and_replicate(
            unique_queries_df, "block", num_blocks, "shard", num_shards
        )
    )
    tile_results_df = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k, skip_own),
        "query bigint, query_id bigint, vec_id bigint, score bigint",
    )
    top_k_df = top_k_per_group(tile_results_df, ["query"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class TopKResults:
    """Each query's top ``rows`` (-1 if unfilled), their ``scores``, and the count of rows ``scored``."""

    rows: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


def threshold_top_k(
    vectors: np.ndarray,
    queries: np.ndarray,
    k: int,
    excluded_ranges: np.ndarray | None = None,
) -> TopKResults:
    """Run the threshold algorithm on a batch of queries; ties go to the lower row index.

    Sorted access reads each list from the top for positive weights and from the bottom for
    negative ones, doubling the depth each round. Every row it reaches is scored in full. The values
    at the current depth give an upper bound on the score of any unseen row, so a query stops once
    its k-th score exceeds that bound. ``excluded_ranges`` gives each query a range of rows to skip.
    """
    vectors, queries = _cast_to_exact_dtype(vectors, queries)
    sorted_rows = np.argsort(vectors, axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_rows, axis=0)
    pos_weights = np.maximum(queries, 0)
    neg_weights = np.minimum(queries, 0)
    excluded_ranges = (
        np.zeros((len(queries), 2), int) if excluded_ranges is None else excluded_ranges
    )
    shape = (len(queries), k)
    results = TopKResults(
        np.full(shape, -1), np.full(shape, _NO_SCORE), np.zeros(len(queries), int)
    )

    active = np.arange(len(queries))
    is_seen = np.zeros(len(vectors), bool)
    prev_depth = 0
    while len(active) and not is_seen.all():
        depth = min(2 * prev_depth + 1, len(vectors))
        from_top = sorted_rows[::-1][
            prev_depth:depth, (queries[active] > 0).any(axis=0)
        ]
        # An all-zero query selects no sorted list and ties on every row.
        uses_bottom = (queries[active] < 0).any(axis=0) | (not from_top.size)
        candidates = np.union1d(from_top, sorted_rows[prev_depth:depth, uses_bottom])
        candidates = candidates[~is_seen[candidates]]
        is_seen[candidates] = True
        for start in range(0, len(candidates), _ROW_BATCH_SIZE):
            rows = candidates[start : start + _ROW_BATCH_SIZE]
            scores = _as_scores(queries[active] @ vectors[rows].T)
            scores[
                (rows >= excluded_ranges[active, :1])
                & (rows < excluded_ranges[active, 1:])
            ] = _NO_SCORE
            _update_top_k(results, active, rows, scores)
        results.scored[active] += len(candidates)
        bound = _as_scores(
            pos_weights[active] @ sorted_values[-depth]
            + neg_weights[active] @ sorted_values[depth - 1]
        )
        active = active[results.scores[active, -1] <= bound]
        prev_depth = depth
    return results


def _update_top_k(
    results: TopKResults, active: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> None:
    """Merge candidates that match or beat a query's k-th score into its top k, in place."""
    k = results.rows.shape[1]
    query_indices, columns = np.nonzero(scores >= results.scores[active, -1:])
    all_queries = np.concatenate([np.repeat(np.arange(len(active)), k), query_indices])
    all_rows = np.concatenate([results.rows[active].ravel(), rows[columns]])
    all_scores = np.concatenate(
        [results.scores[active].ravel(), scores[query_indices, columns]]
    )
    order = np.lexsort((all_rows, ~all_scores, all_queries))
    top_indices = order[
        np.searchsorted(all_queries[order], np.arange(len(active)))[:, None]
        + np.arange(k)
    ]
    results.rows[active], results.scores[active] = (
        all_rows[top_indices],
        all_scores[top_indices],
    )


def _cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast to doubles for speed if no inner product can lose precision, else to Python integers."""
    max_product = math.prod(
        np.abs(matrix.astype(float)).max(initial=1) for matrix in matrices
    )
    dtype = float if max_product * matrices[0].shape[1] < 2**53 else object
    return [matrix.astype(dtype) for matrix in matrices]


def _as_scores(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = np.clip(products, -_MAX_SCORE, _MAX_SCORE)
    return products.astype(np.int64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _search_tile(shard: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    names = ["query", "query_id", "vec_id", "score"]
    if not len(shard) or not len(block):
        return pa.table([pa.array([], pa.int64())] * len(names), names=names)
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    self_match_ranges = np.stack(
        [np.searchsorted(vec_ids, query_ids, side) for side in ("left", "right")],
        axis=1,
    )
    results = threshold_top_k(
        *_to_padded_matrices(shard, block), k, self_match_ranges if skip_own else None
    )
    query_indices, ranks = np.nonzero(results.rows >= 0)
    match_columns = [
        vec_ids[results.rows[query_indices, ranks]],
        results.scores[query_indices, ranks],
    ]
    return pa.table(
        [block["query"].take(query_indices), query_ids[query_indices], *match_columns],
        names=names,
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *map(max, lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    return matrices
