"""DuckDB reference queries for the social plans."""

from linkscout.plans.inputs_sql import FRIENDS


def _common_neighbor_scores_sql(adjacency_table: str) -> str:
    """Build a query that scores every pair with a common neighbour in an adjacency table."""
    return f"""
    WITH sizes AS (SELECT node, count(*) AS degree FROM {adjacency_table} GROUP BY node),
    pairs AS (
        SELECT x.neighbor AS user_a, y.neighbor AS user_b, count(*) AS common_friends,
            sum(1 / ln(degree)) AS adamic_adar, sum(1 / degree) AS resource_allocation
        FROM {adjacency_table} x JOIN {adjacency_table} y USING (node) JOIN sizes USING (node)
        WHERE x.neighbor < y.neighbor GROUP BY ALL)
    SELECT user_a, user_b, common_friends,
        common_friends / (x.degree + y.degree - common_friends) AS jaccard, adamic_adar,
        resource_allocation, x.degree * y.degree AS degree_product, g.node IS NOT NULL AS linked
    FROM pairs JOIN sizes x ON x.node = user_a JOIN sizes y ON y.node = user_b
    LEFT JOIN {adjacency_table} g ON g.node = user_a AND g.neighbor = user_b"""


def _link_growth_ctes(iteration: int) -> str:
    return f"""
added_{iteration} AS MATERIALIZED (
    SELECT user_a, user_b, {iteration} AS round_no, common_friends FROM ({_common_neighbor_scores_sql(f"graph_{iteration - 1}")})
    WHERE NOT linked AND common_friends >= 3 AND jaccard >= 0.5),
graph_{iteration} AS MATERIALIZED (
    FROM graph_{iteration - 1} UNION ALL SELECT user_a, user_b FROM added_{iteration}
    UNION ALL SELECT user_b, user_a FROM added_{iteration})"""


def _label_propagation_cte(iteration: int) -> str:
    return f"""
labels_{iteration} AS MATERIALIZED (
    SELECT node, first(label ORDER BY votes DESC, label) AS label
    FROM (
        SELECT voters.neighbor AS node, label, count(*) AS votes
        FROM voters JOIN labels_{iteration - 1} USING (node) GROUP BY ALL)
    GROUP BY node)"""


LINK_PREDICTION_SCORES = f"""WITH {FRIENDS}
SELECT * EXCLUDE (linked) FROM ({_common_neighbor_scores_sql("friends")}) WHERE NOT linked"""

FRIEND_SUGGESTIONS = f"""WITH strangers AS ({LINK_PREDICTION_SCORES}),
offers AS (
    SELECT user_a AS user_id, user_b AS suggested_id, common_friends FROM strangers
    UNION ALL SELECT user_b, user_a, common_friends FROM strangers)
SELECT user_id,
    (row_number() OVER (
        PARTITION BY user_id ORDER BY common_friends DESC, suggested_id))::INTEGER AS rank,
    suggested_id, common_friends
FROM offers QUALIFY rank <= 4"""

APPROX_SIMILAR_NODES = f"""WITH {FRIENDS}
SELECT user_a, user_b, jaccard AS jaccard_sim, linked FROM ({_common_neighbor_scores_sql("friends")})
WHERE jaccard >= 0.5"""

ITERATED_DISCOVERY = f"""WITH {FRIENDS}, graph_0 AS (FROM friends),
{",".join(_link_growth_ctes(n) for n in range(1, 6))}
{" UNION ALL ".join(f"SELECT * FROM added_{n}" for n in range(1, 6))}"""

FRIEND_COMMUNITIES = f"""WITH {FRIENDS},
voters AS MATERIALIZED (FROM friends UNION SELECT node, node FROM friends),
labels_0 AS (SELECT DISTINCT node, node AS label FROM friends),
{",".join(_label_propagation_cte(n) for n in range(1, 11))}
SELECT node AS user_id, min(node) OVER (PARTITION BY label) AS community,
    count(*) OVER (PARTITION BY label) AS community_size
FROM labels_10"""
