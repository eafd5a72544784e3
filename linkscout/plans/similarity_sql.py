"""DuckDB reference queries for the similarity plans."""

from linkscout.plans.inputs_sql import (
    EDGES,
    MENTIONS,
    NEIGHBORS,
    NOVEL_LINKS,
    set_similarity,
)

_STRING_ID_FRIENDS = """
ids AS (
    SELECT user_id::VARCHAR AS node, friend_id::VARCHAR AS neighbor FROM friendships
    WHERE user_id IS NOT NULL AND friend_id IS NOT NULL),
friends AS (FROM ids UNION SELECT neighbor, node FROM ids)"""

_HUB_OVERLAP = f"""{NOVEL_LINKS},
partners AS (SELECT other AS node FROM novel_links WHERE entity = '17'),
around AS (SELECT node, other AS neighbor FROM partners JOIN novel_links ON entity = node),
hub_overlap AS (
    SELECT node, count(*) AS degree, count(*) FILTER (neighbor IN (FROM partners)) AS shared,
        (SELECT count(*) FROM partners) AS entity_degree
    FROM around GROUP BY node)"""


def _overlap_ctes(pairs_query: str) -> str:
    """Build CTEs ending in ``overlap``, the Jaccard similarity in ``neighbors`` of each queried (``u``, ``v``)."""
    return f"""
sizes AS (SELECT node, count(*) AS degree FROM neighbors GROUP BY node),
wanted AS MATERIALIZED (
    SELECT u, v, x.degree + y.degree AS total, if(x.degree < y.degree, u, v) AS smaller,
        if(x.degree < y.degree, v, u) AS larger
    FROM ({pairs_query}) JOIN sizes x ON x.node = u JOIN sizes y ON y.node = v),
overlap AS (
    SELECT u, v, count(y.node) / (total - count(y.node)) AS jaccard_sim
    FROM wanted JOIN neighbors x ON x.node = smaller
    LEFT JOIN neighbors y ON y.node = larger AND y.neighbor = x.neighbor GROUP BY u, v, total)"""


SYMMETRIZE_EDGES = f"""WITH {EDGES}
SELECT src AS node, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges"""

EGO_NEIGHBORS = f"""WITH {EDGES},
around AS (
    SELECT if(src = '17', dst, src) AS neighbor, count(*) FILTER (src = '17') AS out_edges,
        count(*) FILTER (dst = '17') AS in_edges
    FROM edges WHERE '17' IN (src, dst) GROUP BY ALL)
SELECT neighbor, coalesce(lower(label), neighbor) AS label, out_edges, in_edges
FROM around LEFT JOIN disease_labels ON code = neighbor"""

NEIGHBOR_SETS = f"""WITH {_STRING_ID_FRIENDS}
SELECT node, list(neighbor ORDER BY neighbor) AS neighbors, count(*) AS degree
FROM friends GROUP BY node"""

NEIGHBOR_PAGES = f"""WITH {_STRING_ID_FRIENDS},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY node ORDER BY neighbor) + 49) // 50 AS page
    FROM friends)
SELECT node, page, list(neighbor ORDER BY neighbor) AS neighbors FROM paged GROUP BY ALL"""

NEIGHBOR_EXPAND = f"WITH {_HUB_OVERLAP} SELECT * FROM around"

NEIGHBOR_SET_PAIRING = f"WITH {_HUB_OVERLAP} SELECT * FROM hub_overlap"

JACCARD_SIMILARITY = f"""
SELECT a_node, b_node, {set_similarity("_positive_witness", "_negative_witness")} AS jaccard_sim
FROM curated_relations"""

UNORDERED_PAIR_JOIN = f"""WITH {MENTIONS}
SELECT mention_id, subject_code, object_code, jaccard_sim
FROM mentions JOIN ({JACCARD_SIMILARITY}) USING (a_node, b_node)
WHERE subject_code IS NOT NULL AND object_code IS NOT NULL"""

ORDER_BY_SIMILARITY = (
    f"{JACCARD_SIMILARITY} ORDER BY jaccard_sim DESC NULLS LAST, a_node, b_node"
)

JACCARD_RANK = f"""WITH {_HUB_OVERLAP}
SELECT a_node, b_node, _weight, shared / (degree + entity_degree - shared) AS jaccard_sim
FROM novel_links JOIN hub_overlap ON node = other WHERE entity = '17'"""

JACCARD_RANK_ALL = f"""WITH {EDGES},
neighbors AS (SELECT src AS node, dst AS neighbor FROM edges UNION SELECT dst, src FROM edges),
{_overlap_ctes("SELECT DISTINCT src AS u, dst AS v FROM edges")}
SELECT line_id, src, dst, jaccard_sim FROM edges JOIN overlap ON src = u AND dst = v"""

NOVEL_RERANK_BY_JACCARD = f"""WITH {NOVEL_LINKS}, {NEIGHBORS},
{_overlap_ctes("SELECT a_node AS u, b_node AS v FROM novel WHERE a_node <> b_node")}
SELECT entity,
    (row_number() OVER (
        PARTITION BY entity ORDER BY jaccard_sim DESC, _weight DESC, other))::INTEGER AS rank,
    other, _weight, jaccard_sim
FROM novel_links JOIN overlap ON a_node = u AND b_node = v QUALIFY rank <= 4"""
