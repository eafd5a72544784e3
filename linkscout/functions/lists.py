"""Array column expressions. Null arrays are treated as empty, and null elements are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from linkscout.functions.columns import evaluate_once


def items(values: Column | str) -> Column:
    """Return the non-null elements in order, or an empty array for null input."""
    return coalesce(array_compact(values), array())


def item_count(values: Column | str) -> Column:
    """Count the non-null elements, including duplicates."""
    return size(items(values))


def jaccard(intersection_size: str, first_size: str, second_size: str) -> Column:
    """Compute Jaccard similarity from set and intersection sizes; null if both sets are empty."""
    return try_divide(
        intersection_size, col(first_size) + col(second_size) - col(intersection_size)
    )


def count_non_null_items(first: Column | str, second: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays treated as sets; null if both are empty."""
    left, right = items(first), items(second)
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def jaccard_similarity(first: Column | str, second: Column | str) -> Column:
    """Compute the dot product of two vectors of equal length."""
    products = zip_with(first, second, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def unit_vector(vector: Column | str) -> Column:
    """Scale ``vector`` to unit L2 norm."""
    norm = sqrt(jaccard_similarity(vector, vector))
    return evaluate_once(norm, lambda divisor: transform(vector, lambda x: x / divisor))
