"""Data quality checks for inputs that could break, skew or silently distort discovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    size,
    split,
    try_divide,
)

from linkscout.functions.columns import coalesce_zero, union_by_name
from linkscout.functions.lists import item_count
from linkscout.functions.pairs import PAIR_COLUMNS
from linkscout.operators.edges import (
    directed_steps,
    line_edges,
    distinct_nodes,
    split_lines,
)
from linkscout.scratch import materialize


def feed_quality(lines: DataFrame, labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count total lines and lines failing each quality check, grouped by ``by``.

    Lines are joined to the small set of unlabeled codes rather than to the full dictionary.
    """
    unlabeled_nodes = materialize(
        distinct_nodes(line_edges(lines)).join(
            labels.selectExpr("code AS node"), "node", "left_anti"
        )
    )
    parsed_lines = split_lines(lines).select(
        *by, "src", "dst", (size(split("line", " ", 3)) > 2).alias("has_more")
    )
    for endpoint in ("src", "dst"):
        unlabeled_flags = unlabeled_nodes.selectExpr(
            f"node AS {endpoint}", f"true AS {endpoint}_unlisted"
        )
        parsed_lines = parsed_lines.join(unlabeled_flags, endpoint, "left")
    failure_conditions = {
        "malformed": "src IS NULL",
        "empty_ids": "src = '' OR dst = ''",
        "extra_tokens": "has_more",
        "loops": "src = dst",
        "unlisted": "src_unlisted OR dst_unlisted",
    }
    return parsed_lines.groupBy(*by).agg(
        count("*").alias("line_count"),
        *[
            count_if(expr(condition)).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )


def degree_profile(edge_counts: DataFrame) -> DataFrame:
    """Compute the degrees of each ``code`` and the share of two-hop walks passing through it."""
    profile = materialize(
        directed_steps(edge_counts)
        .groupBy(col("node").alias("code"))
        .agg(
            expr("sum(if(forward, 0, edges)) AS in_edges"),
            expr("sum(if(forward, edges, 0)) AS out_edges"),
            expr("count_if(NOT forward) AS sources"),
            expr("count_if(forward) AS targets"),
        )
        .selectExpr("*", "in_edges * out_edges AS walks_through")
    )
    total_walks = profile.agg(expr("sum(double(walks_through))")).scalar()
    return profile.withColumn("walk_share", try_divide("walks_through", total_walks))


def dictionary_gaps(
    edge_counts: DataFrame, names: DataFrame, labels: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return the codes that are missing edges, a name, a label or a description."""
    endpoint_code = explode(array_distinct(array("src", "dst"))).alias("code")
    code_occurrences = union_by_name(
        edge_counts.select(endpoint_code, "edges"),
        names.selectExpr("code", "true AS has_name"),
        labels.selectExpr("code", "label IS NOT NULL AS has_label"),
        descriptions.select("code", (item_count("lines") > 0).alias("has_description")),
    )
    flag_cols = ["has_name", "has_label", "has_description"]
    return (
        code_occurrences.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            coalesce_zero(F.sum("edges")).alias("edges"),
            *[(count_if(c) > 0).alias(c) for c in flag_cols],
        )
        .filter("edges = 0 OR NOT (has_name AND has_label AND has_description)")
    )


def conflicting_pairs(**votes: DataFrame) -> DataFrame:
    """Return the pairs with a positive net vote in one source and a negative one in another.

    Each keyword names a source's net vote column; its value is a DataFrame of pairs and ``vote``.
    The net vote is null if the source has no row for the pair.
    """
    all_votes = union_by_name(
        *[
            df.select(*PAIR_COLUMNS, col("vote").alias(source))
            for source, df in votes.items()
        ]
    )
    net_votes = all_votes.groupBy(*PAIR_COLUMNS).agg(
        *[F.sum(source).alias(source) for source in votes]
    )
    return net_votes.filter((greatest(*votes) > 0) & (least(*votes) < 0))
