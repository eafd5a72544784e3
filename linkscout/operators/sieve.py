"""Use a Bloom filter to drop non-matching rows before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from linkscout.operators import skew

# Each key sets one bit in every 64-bit word of its block. The false positive rate is about 0.1%.
_WORDS, _KEYS_PER_BLOCK = 8, 32


def apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``join_key`` is in ``lookup_df``, plus a few false positives.

    Reads ``lookup_df`` twice and broadcasts only a Bloom filter of bounded size. The false positive
    rate increases beyond roughly 16 million keys.
    """
    num_blocks = min(lookup_df.count() // _KEYS_PER_BLOCK + 1, skew.MAX_BROADCAST_ROWS)
    if not num_blocks:
        return df
    block_id = expr(f"pmod(hash({join_key}), {num_blocks})")
    bit_masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright(xxhash64({join_key}), {6 * n}) & 63))"
        for n in range(_WORDS)
    }
    words = [expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()]
    bloom_filter = lookup_df.groupBy(block_id.alias("_block")).agg(*words)
    all_bits_set = expr(
        " AND ".join(f"({word} & {mask}) != 0" for word, mask in bit_masks.items())
    )
    return df.join(
        broadcast(bloom_filter), (block_id == col("_block")) & all_bits_set, "left_semi"
    )


def sparse_lookup_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to a narrow, materialized ``lookup_df`` when few rows are expected to match."""
    lookup_count = lookup_df.count()
    candidates = (
        df
        if lookup_count <= skew.MAX_BROADCAST_ROWS
        else apply_bloom_filter(df, lookup_df, join_key)
    )
    return candidates.join(skew.with_join_hint(lookup_df, lookup_count), join_key)
