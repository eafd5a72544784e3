"""Plans that analyze the code graph beyond two hops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout.graph import reach, scores, structure
from linkscout.operators.edges import adjacency_of
from linkscout.plans import inputs
from linkscout.plans.inputs import FOCUS_ENTITY, HUB_ENTITY

WALK_STARTS = (FOCUS_ENTITY, HUB_ENTITY, "9")


def entity_circles(
    spark: SparkSession, data_dir: str, entity: str = FOCUS_ENTITY
) -> DataFrame:
    """Return every code reachable from ``entity`` with its BFS distance and route."""
    return _rename_node_to_code(
        reach.compute_bfs_distances(inputs.edge_counts(spark, data_dir), entity)
    )


def strongest_chains(
    spark: SparkSession, data_dir: str, entity: str = FOCUS_ENTITY
) -> DataFrame:
    """Compute the widest-path strength from ``entity`` to each code within six hops."""
    return _rename_node_to_code(
        reach.find_widest_paths(inputs.edge_counts(spark, data_dir), entity)
    )


def katz_link_scores(
    spark: SparkSession, data_dir: str, entity: str = FOCUS_ENTITY
) -> DataFrame:
    """Compute Katz scores for the entity's candidate links from walks of two to four hops."""
    return _rename_node_to_code(
        scores.katz_scores(adjacency_of(inputs.edges(spark, data_dir)), entity)
    )


def restart_walk_ranking(
    spark: SparkSession, data_dir: str, starts: tuple[str, ...] = WALK_STARTS
) -> DataFrame:
    """Score the unknown links of each code in ``starts`` using random walk with restart."""
    return _rename_node_to_code(
        scores.random_walk_with_restart(inputs.edge_counts(spark, data_dir), starts)
    )


def node_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's PageRank to distinguish general entities from specific ones."""
    return _rename_node_to_code(scores.pagerank(inputs.edge_counts(spark, data_dir)))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components. Discovery can never propose a link across components."""
    components = structure.components(inputs.edge_counts(spark, data_dir))
    return components.toDF("code", "component", "component_size")


def triangle_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's clustering coefficient, which indicates how reliable its walks are."""
    return _rename_node_to_code(
        structure.clustering_coefficients(adjacency_of(inputs.edges(spark, data_dir)))
    )


def _rename_node_to_code(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("node", "code")
