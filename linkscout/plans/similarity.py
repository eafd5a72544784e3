"""Plans that compute node neighbourhoods and their Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout.functions.lists import count_non_null_items
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, pair_of
from linkscout.operators import edges, similarity
from linkscout.operators.discovery import discover, discover_for
from linkscout.operators.evidence import NEGATIVE_WITNESS_COL, POSITIVE_WITNESS_COL
from linkscout.operators.ranking import top_links_by_overlap, with_labels
from linkscout.operators.similarity import SIMILARITY_COL
from linkscout.plans import inputs
from linkscout.plans.inputs import (
    FRIEND_ENDPOINT_COLS,
    HUB_ENTITY,
    MENTION_ENDPOINT_COLS,
)
from linkscout.scratch import materialize
from linkscout.sources.tables import read_table


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge in both directions."""
    return inputs.edges(spark, data_dir).select(
        edges.explode_both_directions("src", "dst")
    )


def ego_neighbors(
    spark: SparkSession, data_dir: str, entity: str = HUB_ENTITY
) -> DataFrame:
    """Return the entity's direct neighbours with labels and outgoing and incoming edge counts."""
    neighbors_df = edges.ego_network(inputs.edges(spark, data_dir), entity)
    labelled_df = with_labels(
        neighbors_df, read_table(spark, data_dir, "disease_labels"), label="neighbor"
    )
    return labelled_df.select("neighbor", "label", "out_edges", "in_edges")


def neighbor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's adjacency list with string IDs."""
    return edges.neighbor_lists(_read_string_friend_adjacency(spark, data_dir))


def neighbor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's adjacency list in pages of 50 to bound row size for high-degree nodes."""
    return edges.neighbor_pages(
        _read_string_friend_adjacency(spark, data_dir), page_size=50
    )


def neighbor_expand(
    spark: SparkSession, data_dir: str, entity: str = HUB_ENTITY
) -> DataFrame:
    """Return the adjacency rows of each of the entity's neighbours in the novel-link graph."""
    return _get_novel_neighborhoods(spark, data_dir, entity)[1]


def neighbor_set_pairing(
    spark: SparkSession, data_dir: str, entity: str = HUB_ENTITY
) -> DataFrame:
    """Return both degrees and the common neighbour count for the entity's links in the novel-link graph."""
    return similarity.compute_ego_overlap(
        *_get_novel_neighborhoods(spark, data_dir, entity)
    ).drop(SIMILARITY_COL)


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each curated relation's positive and negative witness sites."""
    curated_df = read_table(spark, data_dir, "curated_relations")
    return curated_df.select(
        *PAIR_COLUMNS,
        count_non_null_items(POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL).alias(
            SIMILARITY_COL
        ),
    )


def unordered_pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join paper mentions to the witness similarity of curated relations, ignoring endpoint order."""
    mentions_df = read_table(spark, data_dir, "paper_mentions").select(
        "mention_id", *MENTION_ENDPOINT_COLS
    )
    scores_df = jaccard_similarity(spark, data_dir)
    return similarity.attach_pair_scores(mentions_df, *MENTION_ENDPOINT_COLS, scores_df)


def order_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort curated relations by descending witness similarity (most conflicting evidence first)."""
    return similarity.sort_by_similarity(
        jaccard_similarity(spark, data_dir), *PAIR_COLUMNS
    )


def jaccard_rank(
    spark: SparkSession, data_dir: str, entity: str = HUB_ENTITY
) -> DataFrame:
    """Rank the entity's novel links by their endpoints' Jaccard similarity in the novel-link graph.

    Matches the entity's rows from ``rank_by_jaccard`` over all novel pairs, but avoids computing most pairs.
    """
    neighbors_df, adjacency_df = _get_novel_neighborhoods(spark, data_dir, entity)
    scored_df = neighbors_df.join(
        similarity.compute_ego_overlap(neighbors_df, adjacency_df), "node"
    )
    pairs_df = scored_df.select(*pair_of("entity", "node"), WEIGHT, SIMILARITY_COL)
    return similarity.sort_by_similarity(materialize(pairs_df), *PAIR_COLUMNS)


def jaccard_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edge lines by descending Jaccard similarity of their endpoints' neighbourhoods."""
    edges_df = inputs.edges(spark, data_dir).select("line_id", "src", "dst")
    return similarity.rank_by_jaccard(edges_df, "src", "dst")


def novel_rerank_by_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's top four novel links by Jaccard similarity in the original graph."""
    edge_counts_df = inputs.edge_counts(spark, data_dir)
    node_index_df = edges.build_node_index(edge_counts_df)
    edge_counts_df = materialize(
        edges.remap_columns(edge_counts_df, node_index_df, "src", "dst")
    )
    top_links_df = top_links_by_overlap(
        discover(edge_counts_df), edges.adjacency_of(edge_counts_df)
    )
    top_links_df = edges.remap_columns(
        top_links_df, node_index_df.select("number", "node"), "entity", "other"
    )
    return top_links_df.select("entity", "rank", "other", WEIGHT, SIMILARITY_COL)


def _get_novel_neighborhoods(
    spark: SparkSession, data_dir: str, entity: str
) -> tuple[DataFrame, DataFrame]:
    """Return the entity's neighbours (``node``) and their adjacency rows in the novel-link graph."""
    edge_counts_df = inputs.edge_counts(spark, data_dir)
    entity_links_df = discover_for(
        edge_counts_df, inputs.create_entity_df(spark, entity)
    )
    neighbors_df = materialize(entity_links_df.withColumnRenamed("other", "node"))
    neighbor_links_df = discover_for(
        edge_counts_df, neighbors_df.selectExpr("node AS entity")
    )
    return neighbors_df, neighbor_links_df.selectExpr(
        "entity AS node", "other AS neighbor"
    )


def _read_string_friend_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    edges_df = edges.table_edges(
        read_table(spark, data_dir, "friendships"), *FRIEND_ENDPOINT_COLS
    )
    return edges.adjacency_of(edges_df, loops=True)
