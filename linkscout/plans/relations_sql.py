"""DuckDB reference queries for the relation plans."""

from linkscout.plans.inputs_sql import DIAGNOSES, MENTIONS, sorted_list

_ATTRIBUTES = (
    "obs_id, patient_id, site, finding, gap_days, cost, note, observed_at, received_at"
)


def _pair_aggregate_sql(agg_exprs: str, cap: int = 10000) -> str:
    return f"""WITH {DIAGNOSES}
SELECT a_node, b_node, {agg_exprs} FROM diagnoses
GROUP BY a_node, b_node HAVING count(*) < {cap}"""


TABLE_EDGE_SOURCE = "SELECT subject_code AS src, object_code AS dst FROM paper_mentions"

NODE_ID_CAST = """
SELECT user_id, friend_id, user_id::VARCHAR AS src, friend_id::VARCHAR AS dst FROM friendships"""

ATTRIBUTE_SELECT = f"SELECT {_ATTRIBUTES} FROM co_diagnoses"

CANONICAL_PAIR = f"""
SELECT user_id, friend_id, least(src, dst) AS a_node, greatest(src, dst) AS b_node
FROM ({NODE_ID_CAST})"""

RELATION_ID = (
    f"WITH {MENTIONS} SELECT mention_id, a_node || '_' || b_node AS _rid FROM mentions"
)

CANONICAL_OBSERVATIONS = f"""WITH {DIAGNOSES}
SELECT a_node, b_node, a_node || '_' || b_node AS _rid, {_ATTRIBUTES} FROM diagnoses"""

BUILD_RELATIONS = _pair_aggregate_sql(f"""
    {sorted_list("site", "finding = 'confirmed'")} AS _positive_witness,
    {sorted_list("site", "finding = 'ruled_out'")} AS _negative_witness,
    unnest(arg_min(struct_pack({_ATTRIBUTES}), obs_id)), count(*) AS _weight""")

PAIR_FIRST_ATTRIBUTES = f"""WITH {DIAGNOSES}
SELECT a_node, b_node, {_ATTRIBUTES} FROM diagnoses
QUALIFY count(*) OVER (PARTITION BY a_node, b_node) < 10000
    AND row_number() OVER (PARTITION BY a_node, b_node ORDER BY observed_at NULLS LAST, obs_id) = 1
"""

PAIR_NAMED_AGGREGATES = _pair_aggregate_sql(
    """sum(cost)::DECIMAL(20, 2) AS _sum_cost, avg(gap_days) AS _avg_gap_days,
    count(gap_days) AS _count_gap_days, min(observed_at) AS _min_observed_at,
    max(site) AS _max_site""",
    cap=100,
)

PAIR_WEIGHT = _pair_aggregate_sql("count(*) AS _weight")
PAIR_SUM = _pair_aggregate_sql("sum(cost)::DECIMAL(20, 2) AS _sum_cost")
PAIR_AVG = _pair_aggregate_sql("avg(gap_days) AS _avg_gap_days")
PAIR_COUNT = _pair_aggregate_sql("count(note) AS _count_note")
PAIR_MIN = _pair_aggregate_sql("min(observed_at) AS _min_observed_at")
PAIR_MAX = _pair_aggregate_sql("max(cost) AS _max_cost")
WEIGHT_CAP = _pair_aggregate_sql("count(*) AS _weight", cap=100)
