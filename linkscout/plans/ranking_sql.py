"""DuckDB reference queries for the ranking plans."""

from linkscout.plans.inputs_sql import DISCOVERY, TOP_LINKS

_ORDER_BY_WEIGHT_DESC = "ORDER BY _weight DESC, a_node, b_node"


def ranking_sql(relations_table: str) -> str:
    """Build a query that adds endpoint labels, normalized scores and ranks to a relations table."""
    return f"""
SELECT a_node, b_node, coalesce(lower(x.label), a_node) AS a_label,
    coalesce(lower(y.label), b_node) AS b_label, _weight, _weight / max(_weight) OVER () AS score,
    row_number() OVER ({_ORDER_BY_WEIGHT_DESC}) AS rank
FROM {relations_table}
LEFT JOIN disease_labels x ON x.code = a_node LEFT JOIN disease_labels y ON y.code = b_node"""


INCIDENT_FILTER = f"""WITH {DISCOVERY}
SELECT * FROM edge_totals WHERE _weight < 10000 AND '17' IN (a_node, b_node)"""

OPPOSITE_ENDPOINT = f"""
SELECT if(a_node = '17', b_node, a_node) AS other, _weight FROM ({INCIDENT_FILTER})"""

TOP_RELATIONS = (
    f"WITH {DISCOVERY} SELECT * FROM novel {_ORDER_BY_WEIGHT_DESC} LIMIT 5000"
)

TOP_FOR_ENTITY = f"""WITH {DISCOVERY}
SELECT * FROM novel WHERE '17' IN (a_node, b_node) {_ORDER_BY_WEIGHT_DESC} LIMIT 4"""

NORMALIZE_BY_MAX = (
    f"WITH {DISCOVERY} SELECT *, _weight / max(_weight) OVER () AS score FROM novel"
)

EXPORT_ALL_RELATIONS = f"WITH {DISCOVERY} {ranking_sql('novel')}"

LABEL_ENDPOINTS = (
    f"SELECT a_node, b_node, _weight, a_label, b_label FROM ({EXPORT_ALL_RELATIONS})"
)

WEIGHTED_EDGE_CSV_SINK = f"""
SELECT a_label, b_label, score FROM ({ranking_sql("curated_relations")}) WHERE rank <= 5000"""

TOP_LINKS_PER_ENTITY = f"WITH {TOP_LINKS} SELECT * FROM top_links"
