"""Graph representations used as input by the other operators.

* *edges*: ``src``, ``dst``; one row per observation, so duplicates act as weight.
* *edge counts*: ``src``, ``dst``, ``edges``; one row per distinct directed edge.
* *adjacency*: ``node``, ``neighbor``; one row per edge endpoint, undirected and unweighted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    sort_array,
    struct,
    when,
)

from linkscout.functions.columns import named
from linkscout.functions.pairs import PAIR_COLUMNS, other_endpoint, pair_of
from linkscout.operators.ordering import with_global_rank
from linkscout.scratch import materialize

_HAS_EDGE = "contains(line, ' ')"
_ENDPOINT_EXPRESSIONS = {
    "src": "substring_index(line, ' ', 1)",
    "dst": "substring_index(substring_index(line, ' ', 2), ' ', -1)",
}


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst`` from the first two space-delimited tokens of ``line``.

    Nothing is trimmed, so a token may be empty. A line without a space is malformed and gets null
    endpoints.
    """
    endpoint_exprs = [
        f"if({_HAS_EDGE}, {expr}, NULL) AS {name}"
        for name, expr in _ENDPOINT_EXPRESSIONS.items()
    ]
    return lines.selectExpr("*", *endpoint_exprs)


def line_edges(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines with their parsed ``src`` and ``dst``."""
    endpoint_exprs = [
        f"{expr} AS {name}" for name, expr in _ENDPOINT_EXPRESSIONS.items()
    ]
    return lines.filter(_HAS_EDGE).selectExpr("*", *endpoint_exprs)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed as an edge."""
    return lines.filter(f"{_HAS_EDGE} IS NOT TRUE")


def node_ids(df: DataFrame, src_col: str, dst_col: str) -> list[Column]:
    """Cast the endpoints to string columns ``src`` and ``dst``, so ``10`` sorts before ``9``."""
    missing = [name for name in (src_col, dst_col) if name not in df.columns]
    if missing:
        raise ValueError(f"endpoint column {missing[0]!r} is not among {df.columns}")
    return [
        named(src_col).cast("string").alias("src"),
        named(dst_col).cast("string").alias("dst"),
    ]


def table_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Convert each row to an edge from ``src_col`` to ``dst_col``."""
    return df.select(*node_ids(df, src_col, dst_col))


def merge_repeats(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate duplicate edges into edge counts within each ``by`` group.

    Duplicates are combined map-side before the first shuffle, so a hot edge does not cause skew.
    """
    return edges.groupBy(*by, "src", "dst").agg(count("*").alias("edges"))


def count_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute edge counts, materialized because most operators read them several times."""
    return materialize(merge_repeats(edges, by))


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edge endpoints as a ``node`` column."""
    return materialize(
        edges.select(explode(array("src", "dst")).alias("node")).distinct()
    )


def build_node_index(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to an order-preserving integer ``number`` that is cheaper to shuffle."""
    return with_global_rank(distinct_nodes(edges), ["node"]).selectExpr(
        "node", "int(rank) AS number"
    )


def remap_columns(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the values of ``columns`` by inner-joining to the (key, value) table ``mapping``."""
    for name in columns:
        joined = df.join(mapping.toDF(name, "_translation"), name)
        df = joined.withColumn(name, col("_translation")).select(*df.columns)
    return df


def explode_both_directions(
    first: Column | str,
    second: Column | str,
    names: Sequence[str] = ("node", "neighbor"),
) -> Column:
    """Return a generator expression that emits each edge in both directions in a single scan."""
    endpoints = [
        col(endpoint) if isinstance(endpoint, str) else endpoint
        for endpoint in (first, second)
    ]
    directions = [
        struct(near.alias(names[0]), far.alias(names[1]))
        for near, far in (endpoints, endpoints[::-1])
    ]
    return inline(array(*directions))


def explode_by_endpoint(
    pairs: DataFrame, near: str = "node", far: str = "neighbor"
) -> DataFrame:
    """Emit each pair in both directions as columns ``near`` and ``far``; self-pairs appear once."""
    exploded = pairs.withColumn(near, explode(array_distinct(array(*PAIR_COLUMNS))))
    return exploded.withColumn(far, other_endpoint(col(near))).drop(*PAIR_COLUMNS)


def directed_steps(edge_counts: DataFrame) -> DataFrame:
    """Emit each edge as (``node``, ``neighbor``) in both directions, with a ``forward`` flag."""
    steps = F.expr(
        "inline(array(struct(src AS node, dst AS neighbor, true AS forward),"
        " struct(dst AS node, src AS neighbor, false AS forward)))"
    )
    return edge_counts.select("*", steps).drop("src", "dst")


def adjacency_of(
    df: DataFrame, src_col: str = "src", dst_col: str = "dst", *, loops: bool = False
) -> DataFrame:
    """Build a materialized adjacency table, ignoring rows with a null endpoint.

    If ``loops`` is set, self-loops are kept, so a node can be its own neighbor.
    """
    src, dst = named(src_col), named(dst_col)
    is_valid_edge = src.isNotNull() & dst.isNotNull() if loops else src != dst
    return materialize(
        explode_by_endpoint(
            df.filter(is_valid_edge).select(*pair_of(src, dst)).distinct()
        )
    )


def compute_degrees(adjacency: DataFrame) -> DataFrame:
    """Compute and materialize the ``degree`` of each ``node``."""
    return materialize(adjacency.groupBy("node").agg(count("*").alias("degree")))


def join_endpoint_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join both endpoints to a table keyed by ``node``, prefixing its columns ``a_`` and ``b_``."""
    for prefix in "ab":
        pairs = pairs.join(
            nodes.toDF(*[f"{prefix}_{name}" for name in nodes.columns]),
            f"{prefix}_node",
        )
    return pairs


def neighbor_lists(adjacency: DataFrame) -> DataFrame:
    """Return one row per node with its sorted ``neighbors`` and ``degree``.

    Row size grows with degree, so use ``neighbor_pages`` for graphs with very high-degree nodes.
    """
    return adjacency.groupBy("node").agg(
        sort_array(collect_list("neighbor")).alias("neighbors"),
        count("*").alias("degree"),
    )


def neighbor_pages(adjacency: DataFrame, page_size: int) -> DataFrame:
    """Paginate each node's sorted ``neighbors`` by ``page_size``, with a 1-based ``page`` number."""
    ranked = with_global_rank(adjacency, ["node", "neighbor"])
    start_ranks = materialize(ranked.groupBy("node").agg(F.min("rank").alias("start")))
    offset = col("rank") - col("start")
    # Key each page by its first rank, not its node, to spread high-degree nodes across tasks.
    pages = ranked.join(start_ranks, "node").groupBy(
        (col("rank") - offset % page_size).alias("first")
    )
    return pages.agg(
        F.first("node").alias("node"),
        F.first(floor(offset / page_size) + 1).alias("page"),
        sort_array(collect_list("neighbor")).alias("neighbors"),
    ).drop("first")


def ego_network(edges: DataFrame, entity: str) -> DataFrame:
    """Count the outgoing and incoming edges of ``entity`` per ``neighbor``."""
    is_outgoing = col("src") == entity
    is_incoming = col("dst") == entity
    neighbor = when(is_outgoing, col("dst")).otherwise(col("src")).alias("neighbor")
    return (
        edges.filter(is_outgoing | is_incoming)
        .groupBy(neighbor)
        .agg(
            count_if(is_outgoing).alias("out_edges"),
            count_if(is_incoming).alias("in_edges"),
        )
    )
