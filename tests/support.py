"""Shared test helpers for building sample tables and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkscout.sources.tables import SCHEMAS, table_path


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_edge_counts(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the number of occurrences of each edge."""
    rows = [(*edge, n) for edge, n in Counter(edges).items()]
    return make_df(spark, rows, "src string, dst string, edges bigint")


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted for deterministic comparison."""
    return in_order(tuple(row) for row in table.select(*columns or ["*"]).collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=_sort_key)


def collect_as_dict(table: DataFrame, *columns: str) -> dict:
    """Collect the last column into a dict keyed by the other columns; keys must be unique."""
    rows = collect_sorted_rows(table, *columns)
    result = {row[:-1] if len(row) > 2 else row[0]: row[-1] for row in rows}
    assert len(result) == len(rows), "a key is repeated"
    return result


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order, with float tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    assert actual.num_rows == expected.num_rows
    actual, expected = _except_all(actual, expected), _except_all(expected, actual)
    for actual_row, expected_row in zip(
        *map(_exact_columns_first, (actual, expected)), strict=True
    ):
        assert all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _except_all(left: pa.Table, right: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("these", left)
        connection.register("those", right)
        return pa.table(connection.sql("FROM these EXCEPT ALL FROM those"))


def _normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in schema]


def _exact_columns_first(table: pa.Table) -> list[tuple]:
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    normalized = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    ]
    return in_order(zip(*[column.to_pylist() for column in normalized]))


def _sort_key(values) -> list:
    return [
        (
            (0,)
            if value is None
            else (1, _sort_key(value) if isinstance(value, list) else value)
        )
        for value in values
    ]


def _approx_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
