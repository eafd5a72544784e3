"""Select, normalize and label the highest-weight relations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lower, try_divide

from linkscout.functions.lists import items
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT, weight_desc_order
from linkscout.operators.edges import explode_by_endpoint
from linkscout.operators.ordering import top_k_per_group
from linkscout.operators.similarity import SIMILARITY_COL, with_neighborhood_overlap

# Number of relations per export, and number of links per search result.
EXPORT_SIZE = 5000
LINKS_PER_ENTITY = 4


def strongest(relations: DataFrame, k: int = EXPORT_SIZE) -> DataFrame:
    """Return the top ``k`` relations in descending order of weight."""
    return relations.orderBy(*weight_desc_order()).limit(k)


def to_entity_links(relations: DataFrame) -> DataFrame:
    """Return one (``entity``, ``other``) link per relation endpoint; self pairs appear once."""
    return explode_by_endpoint(relations, "entity", "other")


def top_links(links: DataFrame, k: int = LINKS_PER_ENTITY) -> DataFrame:
    """Return each entity's top ``k`` links by weight, with their ``rank``.

    Within one entity, ordering by the other endpoint is equivalent to ordering by the pair.
    """
    ranked = top_k_per_group(links, ["entity"], [desc(WEIGHT), "other"], k)
    return ranked.select(
        "entity", "rank", "other", *ranked.drop("entity", "rank", "other").columns
    )


def top_links_by_overlap(
    relations: DataFrame, adjacency: DataFrame, k: int = LINKS_PER_ENTITY
) -> DataFrame:
    """Return each entity's top ``k`` links by endpoint Jaccard similarity in ``adjacency``.

    Unlike similarity, weight is biased towards hubs, which are two hops from most nodes.
    """
    scored = with_neighborhood_overlap(relations.filter("a_node != b_node"), adjacency)
    links = to_entity_links(scored.select(*PAIR_COLUMNS, WEIGHT, SIMILARITY_COL))
    return top_k_per_group(
        links, ["entity"], [desc(SIMILARITY_COL), desc(WEIGHT), "other"], k
    )


def with_normalized_score(relations: DataFrame) -> DataFrame:
    """Add ``score``, the weight divided by the maximum weight. Reads ``relations`` twice."""
    max_weight = relations.agg(F.max(WEIGHT)).scalar()
    return relations.withColumn("score", try_divide(WEIGHT, max_weight))


def with_labels(df: DataFrame, labels: DataFrame, **code_cols: str) -> DataFrame:
    """Add lower-case labels; each keyword maps a new label column to an existing code column.

    Falls back to the code when it has no label.
    """
    for label_col, code_col in code_cols.items():
        lookup_df = labels.select(
            col("code").alias(code_col), lower("label").alias(label_col)
        )
        joined = df.join(lookup_df, code_col, "left")
        df = joined.select(*df.columns, coalesce(label_col, code_col).alias(label_col))
    return df


def label_endpoints(relations: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``a_label`` and ``b_label``."""
    return with_labels(relations, labels, a_label="a_node", b_label="b_node")


def with_link_descriptions(links: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add the non-null description ``lines`` of each link's other endpoint, or an empty array."""
    joined = links.join(
        descriptions.selectExpr("code AS other", "lines"), "other", "left"
    )
    return joined.select(*links.columns, items("lines").alias("lines"))
