"""Plans that approximate expensive aggregations in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout.graph.reach import estimate_reach_counts
from linkscout.operators import sketches
from linkscout.operators.edges import count_edges
from linkscout.plans import inputs


def approx_jaccard_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each novel pair, estimate the Jaccard similarity of its endpoints' novel neighbors."""
    return sketches.estimate_overlap(inputs.novel_pairs(spark, data_dir))


def approx_circle_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of codes reachable from each code within two, three and four hops."""
    reach_counts = estimate_reach_counts(inputs.edge_counts(spark, data_dir))
    return reach_counts.drop("within_1").withColumnRenamed("node", "code")


def approx_discovery_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of a discovery run per site and overall (the row with a null site)."""
    return sketches.estimate_discovery_size(
        count_edges(inputs.edges(spark, data_dir), ["site"]), "site"
    )


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of known and candidate weights to tune the cap."""
    return sketches.estimate_weight_quantiles(
        inputs.edge_counts(spark, data_dir), [500, 900, 990, 999]
    )


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter pairs that account for at least 0.1% of all edges."""
    heavy_hitters = sketches.find_heavy_hitter_pairs(inputs.edges(spark, data_dir))
    return heavy_hitters.withColumnRenamed("edges", "weight_estimate")
