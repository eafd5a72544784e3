"""Plans over the undirected friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout.functions.pairs import PAIR_COLUMNS
from linkscout.graph import structure
from linkscout.operators import undirected
from linkscout.operators.similarity import SIMILARITY_COL
from linkscout.plans import inputs

_USERS = ["a_node AS user_a", "b_node AS user_b"]


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, suggest the four non-friends with the most common friends."""
    return undirected.suggest_neighbors(inputs.friends(spark, data_dir)).selectExpr(
        "node AS user_id", "rank", "other AS suggested_id", "shared AS common_friends"
    )


def link_prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard link prediction scores for unlinked user pairs with a common friend."""
    score_cols = ["jaccard", "adamic_adar", "resource_allocation", "degree_product"]
    pairs_df = undirected.compute_link_scores(inputs.friends(spark, data_dir))
    return pairs_df.selectExpr(*_USERS, "shared AS common_friends", *score_cols)


def approx_similar_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs whose friend sets have Jaccard similarity >= 0.5, with no false negatives."""
    friends_df = inputs.friends(spark, data_dir)
    links_df = friends_df.selectExpr(
        "node AS a_node", "neighbor AS b_node", "true AS linked"
    )
    pairs_df = undirected.find_similar_nodes(friends_df, 0.5).join(
        links_df, PAIR_COLUMNS, "left"
    )
    return pairs_df.selectExpr(*_USERS, SIMILARITY_COL, "linked IS NOT NULL AS linked")


def iterated_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendships added over five iterations of accepting high-confidence suggestions."""
    added_links_df = undirected.grow_links(inputs.friends(spark, data_dir))
    return added_links_df.selectExpr(
        *_USERS, "iteration AS round_no", "shared AS common_friends"
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's degree and k-core number."""
    cores_df = structure.core_numbers(inputs.friends(spark, data_dir))
    return cores_df.selectExpr("node AS user_id", "degree", "int(core) AS core_number")


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community, identified by its minimum user ID."""
    communities_df = structure.detect_communities(inputs.friends(spark, data_dir))
    return communities_df.toDF("user_id", "community", "community_size")
