"""Plans that collect evidence with witness hooks and evaluate it with validators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkscout import rules
from linkscout.functions.pairs import PAIR_COLUMNS, WEIGHT
from linkscout.operators.evidence import (
    NEGATIVE_WITNESS_COL,
    POSITIVE_WITNESS_COL,
    Hooks,
    filter_accepted,
    python_validator,
    drop_witness_columns,
    validate,
)
from linkscout.operators.relations import build_relations, sample_witnesses
from linkscout.operators.sql import SqlRegistry
from linkscout.plans import inputs
from linkscout.plans.inputs import DIAGNOSIS_ENDPOINT_COLS, MENTION_ENDPOINT_COLS
from linkscout.sources.tables import read_table

CURATOR_SUMMARY = """
    SELECT curator, count(*) AS relations, sum(_weight) AS total_weight,
        avg({prefix}_overlap(_positive_witness, _negative_witness)) AS mean_overlap
    FROM {prefix}_validated
    GROUP BY curator
"""


def positive_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the sites that confirmed each diagnosis pair."""
    hooks = Hooks(positive=rules.clinical_findings().positive)
    return _clinical_relations(spark, data_dir, hooks).select(
        *PAIR_COLUMNS, POSITIVE_WITNESS_COL
    )


def negative_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the sites that ruled out each diagnosis pair."""
    hooks = Hooks(negative=rules.clinical_findings().negative)
    return _clinical_relations(spark, data_dir, hooks).select(
        *PAIR_COLUMNS, NEGATIVE_WITNESS_COL
    )


def witness_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each pair's positive and negative test markers from notes using Python UDFs."""
    hooks = Hooks.from_python(
        positive=rules.make_note_marker_witness("+"),
        negative=rules.make_note_marker_witness("-"),
    )
    notes = read_table(spark, data_dir, "co_diagnoses").select(
        *DIAGNOSIS_ENDPOINT_COLS, "note"
    )
    return build_relations(notes, *DIAGNOSIS_ENDPOINT_COLS, hooks).drop("note")


def dated_witness_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims supported by their latest confident mention, with the dates for and against."""
    hooks = Hooks(
        rules.make_confident_date_witness("supports"),
        rules.make_confident_date_witness("refutes"),
    )
    claims = build_relations(
        read_table(spark, data_dir, "paper_mentions"), *MENTION_ENDPOINT_COLS, hooks
    )
    return filter_accepted(claims, rules.last_word_supports).select(
        *PAIR_COLUMNS, POSITIVE_WITNESS_COL, NEGATIVE_WITNESS_COL, WEIGHT
    )


def sampled_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evidence per diagnosis pair and sample up to five observation IDs per witness type."""
    observations = inputs.diagnoses_once(spark, data_dir, "finding")
    return sample_witnesses(
        observations, *DIAGNOSIS_ENDPOINT_COLS, rules.clinical_findings("obs_id")
    )


def validator_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated relations with a majority of positive witnesses, keeping witness columns."""
    return filter_accepted(
        read_table(spark, data_dir, "curated_relations"), rules.majority
    )


def drop_internal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the witness columns from the curated relations for downstream use."""
    return drop_witness_columns(read_table(spark, data_dir, "curated_relations"))


def validated_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated relations with a majority of positive witnesses, dropping witness columns."""
    return validate(read_table(spark, data_dir, "curated_relations"), rules.majority)


def validator_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated relations with at least two unopposed witnesses, using a Python UDF."""
    curated = read_table(spark, data_dir, "curated_relations")
    return validate(curated, python_validator(rules.two_unopposed)).select(
        *PAIR_COLUMNS, WEIGHT
    )


def sql_surface(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    prefix: str = "analyst",
) -> DataFrame:
    """Run ``statement`` as is, with hooks and validated relations registered under ``prefix``.

    If no statement is given, summarize the validated relations by curator using a unique prefix.
    """
    if statement is None:
        prefix = f"{prefix}_{uuid.uuid4().hex}"
        statement = CURATOR_SUMMARY.format(prefix=prefix)
    curated = read_table(spark, data_dir, "curated_relations")
    with SqlRegistry(spark) as registry:
        registry.witness(f"{prefix}_marker_for", rules.make_note_marker_witness("+"))
        registry.witness(
            f"{prefix}_marker_against", rules.make_note_marker_witness("-")
        )
        registry.validator(f"{prefix}_majority", rules.MAJORITY_SQL)
        registry.similarity(f"{prefix}_overlap")
        registry.relations(
            f"{prefix}_validated", curated, rules.majority, evidence=True
        )
        return spark.sql(statement)


def _clinical_relations(spark: SparkSession, data_dir: str, hooks: Hooks) -> DataFrame:
    return build_relations(
        read_table(spark, data_dir, "co_diagnoses"), *DIAGNOSIS_ENDPOINT_COLS, hooks
    )
