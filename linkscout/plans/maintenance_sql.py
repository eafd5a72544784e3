"""DuckDB reference queries for the maintenance plans."""

from linkscout.plans.inputs_sql import (
    DIAGNOSES,
    EDGES,
    discovery_ctes,
    items,
    sorted_list,
)
from linkscout.plans.search_sql import json_member_ctes


def _novel_pair_diff_sql(old_predicate: str, new_predicate: str) -> str:
    return f"""WITH {EDGES},
{discovery_ctes(f"(FROM edges WHERE {old_predicate})", "old_")},
{discovery_ctes(f"(FROM edges WHERE {new_predicate})", "new_")}
SELECT a_node, b_node,
    CASE WHEN x._weight IS NULL THEN 'added' WHEN y._weight IS NULL THEN 'removed'
        ELSE 'reweighted' END AS change,
    x._weight AS old_weight, y._weight AS new_weight
FROM old_novel x FULL JOIN new_novel y USING (a_node, b_node)
WHERE x._weight IS DISTINCT FROM y._weight"""


RELATION_STORE_MERGE = f"""WITH {DIAGNOSES},
observed AS (
    SELECT a_node, b_node, {sorted_list("site", "finding = 'confirmed'")} AS pro,
        {sorted_list("site", "finding = 'ruled_out'")} AS contra, count(*) AS n
    FROM complete_diagnoses GROUP BY a_node, b_node),
merged AS (
    SELECT a_node, b_node,
        list_sort({items("_positive_witness")} || {items("pro")}) AS _positive_witness,
        list_sort({items("_negative_witness")} || {items("contra")}) AS _negative_witness,
        curator, coalesce(stored._weight, 0) + coalesce(n, 0) AS _weight,
        CASE WHEN stored._weight IS NULL THEN 'inserted' WHEN n IS NULL THEN 'kept'
            ELSE 'updated' END AS action
    FROM curated_relations stored FULL JOIN observed USING (a_node, b_node))
SELECT * FROM merged WHERE _weight < 10000"""

LABEL_DICTIONARY_UPSERT = f"""
WITH {json_member_ctes("(FROM dictionary_files WHERE kind = 'labels')", "file_id")},
revised AS (
    SELECT key AS code, type, lower(value ->> '$') AS label, file_id FROM members
    WHERE type IN ('VARCHAR', 'NULL')
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY published_at DESC, file_id DESC) = 1)
SELECT code, label, file_id FROM revised WHERE type = 'VARCHAR'
UNION ALL SELECT code, lower(label), NULL FROM disease_labels ANTI JOIN revised USING (code)"""

INCREMENTAL_NOVEL_REFRESH = _novel_pair_diff_sql(
    "batch_no < (SELECT max(batch_no) FROM edge_lines)", "true"
)

EDGE_RETRACTION_REFRESH = _novel_pair_diff_sql("true", "site <> 'north_quay'")

DISCOVERY_BACKFILL = f"""WITH {EDGES},
batches AS (SELECT DISTINCT batch_no FROM edge_lines),
arcs AS (
    SELECT b.batch_no, src, dst, count(*) AS n
    FROM batches b JOIN edges e ON e.batch_no <= b.batch_no GROUP BY ALL),
known AS (
    SELECT batch_no, least(src, dst) AS a_node, greatest(src, dst) AS b_node, sum(n) AS direct
    FROM arcs GROUP BY ALL HAVING direct < 10000),
proposed AS (
    SELECT x.batch_no, least(x.src, y.dst) AS a_node, greatest(x.src, y.dst) AS b_node,
        sum(x.n * y.n) AS walks
    FROM arcs x JOIN arcs y ON x.batch_no = y.batch_no AND x.dst = y.src
    GROUP BY ALL HAVING walks < 10000),
pairs AS (FROM known FULL JOIN proposed USING (batch_no, a_node, b_node))
SELECT batch_no, count(direct) AS known_pairs, count(walks) AS candidate_pairs,
    count(walks) FILTER (direct IS NULL) AS novel_pairs,
    coalesce(sum(walks) FILTER (direct IS NULL), 0)::BIGINT AS novel_weight
FROM batches LEFT JOIN pairs USING (batch_no) GROUP BY batch_no"""
