"""Helpers for referencing and comparing columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, equal_null, lit, transform
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sortable_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns whose data type Spark can sort."""
    return [field.name for field in df.schema if _is_sortable(field.dataType)]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable to avoid recomputing it."""
    return transform(array(value), func)[0]


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count or sum, such as from an outer join or an empty group, with 0."""
    return coalesce(count, lit(0))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_anti_join(
    df: DataFrame, excluded_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``excluded_df``, treating null keys as equal."""
    excluded_keys = excluded_df.select(
        *[col(name).alias(f"_unwanted_{name}") for name in join_keys]
    )
    conditions = [equal_null(name, f"_unwanted_{name}") for name in join_keys]
    return df.join(excluded_keys, reduce(and_, conditions), "left_anti")


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
