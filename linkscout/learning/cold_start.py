"""Cold-start link suggestions for entities without edges, based on their names and descriptions.

The model is a table of association rules (word -> target). A rule's confidence is the fraction of
linked entities with that word that link to the target. Each suggestion takes the score and word
of its highest-confidence rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
)

from linkscout.functions.text import words
from linkscout.operators.ordering import top_k_per_group
from linkscout.operators.ranking import LINKS_PER_ENTITY
from linkscout.operators.skew import tiled_join
from linkscout.scratch import materialize

# Pseudocount added to the denominator of each rule's confidence, so that a word seen only once or
# twice cannot produce an overconfident rule.
SMOOTHING = 3


def extract_entity_words(names: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return one row per ``node`` and distinct ``word`` in its names and description lines.

    Every node also gets the empty word, whose rules provide the most popular targets as a fallback.
    """
    texts = names.selectExpr("code", "name AS text").union(
        descriptions.select("code", concat_ws(" ", "lines"))
    )
    word = explode(array_union(words("text"), lit([""]))).alias("word")
    return materialize(
        texts.dropna().select(col("code").alias("node"), word).distinct()
    )


def fit_word_rules(
    vocabulary: DataFrame, adjacency: DataFrame, k: int = LINKS_PER_ENTITY
) -> DataFrame:
    """Return the ``k`` highest-confidence rules (``word``, ``other``, ``score``) for each word.

    Lower-ranked rules are safe to prune: if one is an entity's best rule for a target, the same
    word already yields ``k`` better targets.
    """
    linked_node_words = materialize(
        vocabulary.join(adjacency.select("node").distinct(), "node", "left_semi")
    )
    word_counts = materialize(
        linked_node_words.groupBy("word").agg(count("*").alias("holders"))
    )
    links = tiled_join(linked_node_words, adjacency.toDF("node", "other"), ["node"])
    support = links.groupBy("word", "other").count()
    top_rules = top_k_per_group(support, ["word"], [desc("count"), "other"], k).join(
        word_counts, "word"
    )
    return top_rules.select(
        "word", "other", expr(f"count / (holders + {SMOOTHING}) AS score")
    )


def suggest_from_words(
    vocabulary: DataFrame, rules: DataFrame, k: int = LINKS_PER_ENTITY
) -> DataFrame:
    """Return the top ``k`` targets per ``node``, each with the ``word`` of its best rule."""
    best_word = F.min(struct(-col("score"), "word"))["word"].alias("word")
    candidates = vocabulary.join(rules, "word").groupBy("node", "other")
    scored = candidates.agg(F.max("score").alias("score"), best_word)
    return top_k_per_group(scored, ["node"], [desc("score"), "other"], k)
