"""Expressions for tokenizing free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

from linkscout.functions.columns import evaluate_once


def words(text: Column | str) -> Column:
    """Split all of ``text`` into lowercase alphanumeric tokens, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def unigrams_and_bigrams(text: Column | str) -> Column:
    """Return the distinct unigrams and bigrams of ``text``, as tokenized by ``words``."""

    def with_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        bigrams = zip_with(
            tokens,
            next_tokens,
            lambda token, next_token: concat_ws(" ", token, next_token),
        )
        return array_union(tokens, bigrams)

    return evaluate_once(words(text), with_bigrams)
