"""DuckDB reference queries for the discovery plans."""

from linkscout.plans.inputs_sql import (
    CONFIRMED,
    DIAGNOSES,
    DISCOVERY,
    EDGES,
    MENTIONS,
    RULED_OUT,
    discovery_ctes,
    items,
    sorted_list,
)

EDGE_LINE_SPLIT = f"WITH {EDGES} SELECT line_id, src, dst FROM edges"

TWO_HOP_WALKS = f"WITH {DISCOVERY} SELECT * FROM routes"

NOVELTY_ANTI_JOIN = f"""WITH {DISCOVERY}
SELECT * FROM walk_totals ANTI JOIN curated_relations USING (a_node, b_node) WHERE _weight < 10000
"""

EVIDENCE_DISCOVERY = f"""WITH {DIAGNOSES}, {MENTIONS},
established AS (
    SELECT a_node, b_node FROM diagnoses GROUP BY ALL
    HAVING count(*) < 10000 AND {CONFIRMED} > {RULED_OUT}),
supported AS (
    SELECT a_node, b_node, first(sentence ORDER BY mention_id) AS sentence, count(*) AS _weight,
        max(published_on) AS _max_published_on
    FROM mentions GROUP BY ALL
    HAVING count(*) < 10000 AND count(DISTINCT paper_id) FILTER (stance = 'supports')
        > count(DISTINCT paper_id) FILTER (stance = 'refutes'))
SELECT * FROM supported ANTI JOIN established USING (a_node, b_node)"""

RELATION_TABLE_DISCOVERY = f"""WITH {DIAGNOSES},
candidates AS (
    SELECT a_node, b_node, {sorted_list("site", "finding = 'confirmed'")} AS _positive_witness,
        {sorted_list("site", "finding = 'ruled_out'")} AS _negative_witness, count(*) AS _weight
    FROM diagnoses GROUP BY ALL HAVING _weight < 10000),
established AS (
    SELECT a_node, b_node, true AS is_known FROM curated_relations
    WHERE len({items("_positive_witness")}) > len({items("_negative_witness")}))
SELECT candidates.*,
    CASE WHEN list_unique(_positive_witness || _negative_witness)
            - list_unique(_negative_witness) < 2 THEN 'rejected'
        WHEN is_known THEN 'known' ELSE 'novel' END AS outcome
FROM candidates LEFT JOIN established USING (a_node, b_node)"""

LITERATURE_DISCOVERY = rf"""WITH {DISCOVERY},
phrases AS (
    SELECT code, regexp_replace(' ' || lower(name) || ' ', '[^\pL\p{{Nd}}]+', ' ', 'g') AS phrase
    FROM disease_names WHERE code IS NOT NULL),
sentences AS (
    SELECT *, regexp_replace(' ' || lower(sentence) || ' ', '[^\pL\p{{Nd}}]+', ' ', 'g') AS words
    FROM paper_mentions),
named AS (
    SELECT DISTINCT mention_id, paper_id, published_on, code
    FROM sentences JOIN phrases ON contains(words, phrase) WHERE phrase <> ' '),
together AS (
    SELECT x.code AS a_node, y.code AS b_node, count(*) AS _weight,
        count(DISTINCT x.paper_id) AS papers, min(x.published_on) AS first_published
    FROM named x JOIN named y ON x.mention_id = y.mention_id AND x.code < y.code GROUP BY ALL)
SELECT * FROM together ANTI JOIN (FROM edge_totals WHERE _weight < 10000) USING (a_node, b_node)
WHERE _weight < 10000"""

EVIDENCE_HOOK_BUNDLE = f"""WITH {DISCOVERY}
SELECT * FROM walk_totals
ANTI JOIN (FROM edge_totals WHERE _weight BETWEEN 2 AND 9999) USING (a_node, b_node)
WHERE _weight BETWEEN 2 AND 9999"""

TABLE_EDGE_DISCOVERY = f"""
WITH requests AS (SELECT user_id::VARCHAR AS src, friend_id::VARCHAR AS dst FROM friendships),
{discovery_ctes("requests")}
SELECT * FROM novel"""

ORDER_SEQUENCE_DISCOVERY = f"""
WITH steps AS (
    SELECT x.l_partkey::VARCHAR AS src, y.l_partkey::VARCHAR AS dst
    FROM lineitem x JOIN lineitem y
        ON x.l_orderkey = y.l_orderkey AND x.l_linenumber + 1 = y.l_linenumber
    WHERE x.l_partkey IS NOT NULL AND y.l_partkey IS NOT NULL),
{discovery_ctes("steps")}
SELECT *, (row_number() OVER (ORDER BY _weight DESC, a_node, b_node))::INTEGER AS rank
FROM novel QUALIFY rank <= 5000"""

VALIDATED_WALK_DISCOVERY = f"""WITH {DIAGNOSES},
judged AS (
    SELECT a_node, b_node, count(*) < 10000 AND {CONFIRMED} > {RULED_OUT} AS is_trusted
    FROM complete_diagnoses GROUP BY ALL),
steps AS (
    SELECT first_code AS src, second_code AS dst
    FROM complete_diagnoses JOIN judged USING (a_node, b_node) WHERE is_trusted),
{discovery_ctes("steps")}
SELECT novel.*, is_trusted IS NOT NULL AS observed
FROM novel LEFT JOIN judged USING (a_node, b_node)"""

PATIENT_TRAJECTORY_DISCOVERY = f"""WITH {DIAGNOSES},
travelled AS (
    SELECT x.first_code AS from_code, y.second_code AS to_code, x.patient_id,
        (epoch_us(y.observed_at) - epoch_us(x.observed_at)) / 86400e6 AS days_apart
    FROM complete_diagnoses x JOIN complete_diagnoses y
        ON x.patient_id = y.patient_id AND x.second_code = y.first_code)
SELECT from_code, to_code, count(*) AS trajectories, count(DISTINCT patient_id) AS patients,
    avg(days_apart) AS mean_days
FROM travelled ANTI JOIN complete_diagnoses
    ON a_node = least(from_code, to_code) AND b_node = greatest(from_code, to_code)
WHERE days_apart > 0 AND days_apart <= 90 AND from_code <> to_code GROUP BY ALL"""

PER_SITE_DISCOVERY = f"""WITH {EDGES},
arcs AS (SELECT site, src, dst, count(*) AS n FROM edges GROUP BY ALL),
known AS (
    SELECT site, least(src, dst) AS a_node, greatest(src, dst) AS b_node
    FROM arcs GROUP BY ALL HAVING sum(n) < 10000),
proposed AS (
    SELECT x.site, least(x.src, y.dst) AS a_node, greatest(x.src, y.dst) AS b_node,
        sum(x.n * y.n) AS walks
    FROM arcs x JOIN arcs y ON x.site = y.site AND x.dst = y.src GROUP BY ALL HAVING walks < 10000),
replicated AS (
    SELECT a_node, b_node, count(*) AS sites, sum(walks)::BIGINT AS _weight
    FROM proposed ANTI JOIN known USING (site, a_node, b_node) GROUP BY ALL HAVING sites >= 2)
SELECT a_node, b_node, sites, _weight, count(site) AS sites_knowing
FROM replicated LEFT JOIN known USING (a_node, b_node) GROUP BY ALL"""

NOVEL_PAIR_EXPLANATIONS = f"""WITH {DISCOVERY},
carried AS (
    SELECT least(src, dst) AS a_node, greatest(src, dst) AS b_node, middle, sum(walks) AS walks
    FROM routes GROUP BY ALL)
SELECT a_node, b_node, _weight, count(*) AS middles,
    first(middle ORDER BY walks DESC, middle) AS top_middle, max(walks)::BIGINT AS top_walks
FROM novel JOIN carried USING (a_node, b_node) GROUP BY ALL"""

HYPOTHESIS_SUPPORT = f"""WITH {DISCOVERY}, {MENTIONS},
suspected AS (
    SELECT a_node, b_node, count(*) AS mentions FROM mentions
    WHERE subject_code IS NOT NULL AND object_code IS NOT NULL GROUP BY ALL)
SELECT suspected.*, coalesce(e._weight, 0) AS edges, coalesce(w._weight, 0) AS walks,
    CASE WHEN e._weight < 10000 THEN 'known' WHEN w._weight < 10000 THEN 'novel'
        ELSE 'unsupported' END AS status
FROM suspected
LEFT JOIN edge_totals e USING (a_node, b_node) LEFT JOIN walk_totals w USING (a_node, b_node)"""
