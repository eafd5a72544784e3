"""Plans that rank, normalize, label and publish the highest-weight links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, other_endpoint, pair_of
from linkscout.jobs.discovery import write_top_links
from linkscout.jobs.export import export_strongest, publish_ranking
from linkscout.operators import ranking
from linkscout.operators.discovery import discover_for, known_relations
from linkscout.operators.edges import merge_repeats
from linkscout.operators.top_discoveries import strongest_discoveries
from linkscout.plans import inputs
from linkscout.plans.inputs import HUB_ENTITY
from linkscout.scratch import materialize, new_scratch_path
from linkscout.sources.csv_export import read_export
from linkscout.sources.tables import read_table


def incident_filter(
    spark: SparkSession, data_dir: str, entity: str = HUB_ENTITY
) -> DataFrame:
    """Return the known relations that have the entity as either endpoint."""
    edges_df = inputs.edges(spark, data_dir)
    incident_df = edges_df.filter((edges_df.src == entity) | (edges_df.dst == entity))
    return known_relations(merge_repeats(incident_df)).select(*PAIR_COLUMNS, WEIGHT)


def opposite_endpoint(
    spark: SparkSession, data_dir: str, entity: str = HUB_ENTITY
) -> DataFrame:
    """Return the opposite endpoint and weight of each of the entity's known relations."""
    return incident_filter(spark, data_dir, entity).select(
        other_endpoint(entity).alias("other"), WEIGHT
    )


def top_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5000 novel pairs, sorted by descending weight."""
    return strongest_discoveries(inputs.edge_counts(spark, data_dir))


def top_for_entity(
    spark: SparkSession, data_dir: str, entity: str = HUB_ENTITY
) -> DataFrame:
    """Return the entity's top four novel pairs by weight, computing only that entity's walks."""
    links_df = discover_for(
        inputs.edge_counts(spark, data_dir), inputs.create_entity_df(spark, entity)
    )
    pairs_df = links_df.select(*pair_of("entity", "other"), WEIGHT)
    return ranking.strongest(pairs_df, ranking.LINKS_PER_ENTITY)


def normalize_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each novel pair by dividing its weight by the maximum weight."""
    return ranking.with_normalized_score(
        materialize(inputs.novel_pairs(spark, data_dir))
    )


def label_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each novel pair with its endpoint labels."""
    labels_df = read_table(spark, data_dir, "disease_labels")
    return ranking.label_endpoints(inputs.novel_pairs(spark, data_dir), labels_df)


def weighted_edge_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 5000 curated relations by weight to a labelled CSV and read it back."""
    output_path = new_scratch_path(spark, "export")
    curated_df = read_table(spark, data_dir, "curated_relations").select(
        *PAIR_COLUMNS, WEIGHT
    )
    export_strongest(
        curated_df, read_table(spark, data_dir, "disease_labels"), output_path
    )
    return read_export(spark, output_path)


def top_links_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of each code's top four novel links by weight, with descriptions."""
    descriptions_df = read_table(spark, data_dir, "disease_descriptions")
    output_path = new_scratch_path(spark, "top-links")
    return write_top_links(
        inputs.edge_counts(spark, data_dir), descriptions_df, output_path
    )


def export_all_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every novel pair with its labels, score and rank."""
    labels_df = read_table(spark, data_dir, "disease_labels")
    output_path = new_scratch_path(spark, "ranking")
    return publish_ranking(inputs.novel_pairs(spark, data_dir), labels_df, output_path)
