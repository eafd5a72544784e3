"""DuckDB reference queries for the audit plans."""

from linkscout.plans.inputs_sql import (
    CONFIRMED,
    DIAGNOSES,
    DISCOVERY,
    EDGES,
    MENTIONS,
    RULED_OUT,
    discovery_ctes,
    items,
)

WEIGHT_CAP_AUDIT = f"""WITH {DISCOVERY}
SELECT 'known' AS side, edge_totals.*, novel._weight IS NOT NULL AS comes_back
FROM edge_totals LEFT JOIN novel USING (a_node, b_node) WHERE edge_totals._weight >= 10000
UNION ALL SELECT 'candidate', *, false FROM walk_totals WHERE _weight >= 10000"""

CAP_SENSITIVITY = f"""WITH {DISCOVERY},
caps AS (SELECT unnest([2, 10, 100, 1000, 10000, 0]) AS cap),
judged AS (
    SELECT cap, e._weight IS NOT NULL AS has_edge,
        has_edge AND (cap = 0 OR e._weight < cap) AS is_known,
        w._weight IS NOT NULL AND (cap = 0 OR w._weight < cap) AS is_candidate
    FROM caps LEFT JOIN (edge_totals e FULL JOIN walk_totals w USING (a_node, b_node)) ON true)
SELECT cap, count(*) FILTER (is_known) AS known_pairs,
    count(*) FILTER (is_candidate) AS candidate_pairs,
    count(*) FILTER (is_candidate AND NOT is_known) AS novel_pairs,
    count(*) FILTER (is_candidate AND NOT is_known AND has_edge) AS false_novel_pairs
FROM judged GROUP BY cap"""

DISCOVERY_BACKTEST = f"""WITH {EDGES}, {discovery_ctes("(FROM edges WHERE batch_no <= 18)")},
outcomes AS (
    SELECT least(src, dst) AS a_node, greatest(src, dst) AS b_node, true AS came_true
    FROM edges WHERE src <> dst GROUP BY ALL HAVING min(batch_no) > 18),
predictions AS (
    SELECT row_number() OVER (ORDER BY _weight DESC, a_node, b_node) AS place, came_true
    FROM novel LEFT JOIN outcomes USING (a_node, b_node) WHERE a_node <> b_node)
SELECT k, count(place) AS predicted, count(came_true) AS hits,
    hits / nullif(predicted, 0) AS hit_rate,
    hits / nullif((SELECT count(*) FROM outcomes), 0) AS recall
FROM (SELECT unnest([10, 100, 1000, 5000, 0]) AS k) LEFT JOIN predictions ON k = 0 OR place <= k
GROUP BY k"""

EDGE_FEED_QUALITY = f"""WITH {EDGES}
SELECT l.batch_no, l.site, count(*) AS line_count, count(*) - count(src) AS malformed,
    count(*) FILTER ('' IN (src, dst)) AS empty_ids,
    count(*) FILTER (len(string_split(l.line, ' ')) > 2) AS extra_tokens,
    count(*) FILTER (src = dst) AS loops,
    count(src) FILTER (x.code IS NULL OR y.code IS NULL) AS unlisted
FROM edge_lines l LEFT JOIN edges USING (line_id)
LEFT JOIN disease_labels x ON x.code = src LEFT JOIN disease_labels y ON y.code = dst GROUP BY ALL
"""

NODE_DEGREE_PROFILE = f"""WITH {EDGES},
ends AS (
    SELECT src AS code, NULL AS source, dst AS target FROM edges
    UNION ALL SELECT dst, src, NULL FROM edges),
profile AS (
    SELECT code, count(source) AS in_edges, count(target) AS out_edges,
        count(DISTINCT source) AS sources, count(DISTINCT target) AS targets,
        in_edges * out_edges AS walks_through
    FROM ends GROUP BY code)
SELECT *, walks_through / nullif(sum(walks_through) OVER (), 0) AS walk_share FROM profile"""

DICTIONARY_COVERAGE_AUDIT = f"""WITH {EDGES},
touching AS (SELECT line_id, src AS code FROM edges UNION SELECT line_id, dst FROM edges),
codes AS (
    SELECT code FROM touching UNION SELECT code FROM disease_names WHERE code IS NOT NULL
    UNION SELECT code FROM disease_labels UNION SELECT code FROM disease_descriptions),
coverage AS (
    SELECT code, (SELECT count(*) FROM touching t WHERE t.code = codes.code) AS edges,
        EXISTS (FROM disease_names n WHERE n.code = codes.code) AS has_name,
        label IS NOT NULL AS has_label, len({items("lines")}) > 0 AS has_description
    FROM codes LEFT JOIN disease_labels USING (code) LEFT JOIN disease_descriptions USING (code))
SELECT * FROM coverage WHERE edges = 0 OR NOT (has_name AND has_label AND has_description)"""

EVIDENCE_CONFLICTS = f"""WITH {DIAGNOSES}, {MENTIONS},
clinics AS (
    SELECT a_node, b_node, {CONFIRMED} - {RULED_OUT} AS clinic_net
    FROM complete_diagnoses GROUP BY ALL),
papers AS (
    SELECT a_node, b_node, count(DISTINCT paper_id) FILTER (stance = 'supports')
        - count(DISTINCT paper_id) FILTER (stance = 'refutes') AS paper_net
    FROM mentions WHERE subject_code IS NOT NULL AND object_code IS NOT NULL GROUP BY ALL),
curators AS (
    SELECT a_node, b_node,
        len({items("_positive_witness")}) - len({items("_negative_witness")}) AS curated_net
    FROM curated_relations)
SELECT * FROM clinics FULL JOIN papers USING (a_node, b_node)
FULL JOIN curators USING (a_node, b_node)
WHERE greatest(clinic_net, paper_net, curated_net) > 0
    AND least(clinic_net, paper_net, curated_net) < 0"""
