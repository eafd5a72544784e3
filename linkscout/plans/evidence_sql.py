"""DuckDB reference queries for the evidence plans."""

from linkscout.plans.inputs_sql import (
    DIAGNOSES,
    MENTIONS,
    items,
    set_similarity,
    sorted_list,
)


def _marker_sql(sign: str) -> str:
    is_marker = f"lambda token: starts_with(token, '{sign}') AND length(token) > 1"
    return f"lower(substr(list_filter(string_split(note, ' '), {is_marker})[1], 2))"


def _distinct_witnesses_sql(witness_col: str) -> str:
    return f"list_distinct(list_transform({items(witness_col)}, lambda w: lower(trim(w, ' '))))"


POSITIVE_WITNESSES = f"""WITH {DIAGNOSES}
SELECT a_node, b_node, {sorted_list("site", "finding = 'confirmed'")} AS _positive_witness
FROM diagnoses GROUP BY a_node, b_node HAVING count(*) < 10000"""

NEGATIVE_WITNESSES = f"""WITH {DIAGNOSES}
SELECT a_node, b_node, {sorted_list("site", "finding = 'ruled_out'")} AS _negative_witness
FROM diagnoses GROUP BY a_node, b_node HAVING count(*) < 10000"""

WITNESS_UDF = f"""WITH {DIAGNOSES},
markers AS (SELECT a_node, b_node, {_marker_sql("+")} AS plus, {_marker_sql("-")} AS minus FROM diagnoses)
SELECT a_node, b_node, {sorted_list("plus")} AS _positive_witness,
    {sorted_list("minus")} AS _negative_witness, count(*) AS _weight
FROM markers GROUP BY a_node, b_node HAVING count(*) < 10000"""

DATED_WITNESS_VALIDATION = f"""WITH {MENTIONS},
rated AS (SELECT *, confidence >= 0.5 AND NOT isnan(confidence) AS sure FROM mentions),
claims AS (
    SELECT a_node, b_node,
        {sorted_list("published_on", "sure AND stance = 'supports'")} AS _positive_witness,
        {sorted_list("published_on", "sure AND stance = 'refutes'")} AS _negative_witness,
        count(*) AS _weight
    FROM rated GROUP BY a_node, b_node)
SELECT * FROM claims
WHERE _weight < 10000 AND len(_positive_witness) > 0
    AND (len(_negative_witness) = 0 OR _positive_witness[-1] > _negative_witness[-1])"""

VALIDATOR_FILTER = f"""
SELECT * FROM curated_relations
WHERE len({items("_positive_witness")}) > len({items("_negative_witness")})"""

DROP_INTERNAL_COLUMNS = """
SELECT * EXCLUDE (_positive_witness, _negative_witness) FROM curated_relations"""

VALIDATED_RELATIONS = f"""
SELECT * EXCLUDE (_positive_witness, _negative_witness) FROM ({VALIDATOR_FILTER})"""

VALIDATOR_UDF = f"""
WITH voices AS (
    SELECT *, {_distinct_witnesses_sql("_positive_witness")} AS pro, {_distinct_witnesses_sql("_negative_witness")} AS contra
    FROM curated_relations)
SELECT a_node, b_node, _weight FROM voices WHERE len(pro) - len(list_intersect(pro, contra)) >= 2"""

SQL_SURFACE = f"""
SELECT curator, count(*) AS relations, sum(_weight)::BIGINT AS total_weight,
    avg({set_similarity("_positive_witness", "_negative_witness")}) AS mean_overlap
FROM ({VALIDATOR_FILTER}) GROUP BY curator"""
