"""A validator trained on verdicts and a stance classifier trained on labelled sentences."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_repeat,
    col,
    concat,
    isnotnull,
    lit,
    log2,
    lower,
    size,
    transform,
    trim,
)

from linkscout.functions.lists import items
from linkscout.functions.text import unigrams_and_bigrams
from linkscout.learning.classifier import TermModel, classify_terms, fit_terms, steady
from linkscout.operators.evidence import NEGATIVE_WITNESS_COL, POSITIVE_WITNESS_COL

STANCES = ["supports", "refutes", "neutral"]


def fit_validator(relations: DataFrame) -> TermModel:
    """Fit a classifier that predicts ``verdict`` from the positive and negative witnesses."""
    examples = relations.filter("verdict IS NOT NULL").withColumn(
        "label", col("verdict")
    )
    return fit_terms(examples, _build_witness_terms(), classes=2, penalty=0.002)


def predict_verdicts(relations: DataFrame, model: TermModel) -> DataFrame:
    """Add the ``probability`` of a positive verdict, and whether the relation is ``accepted``."""
    probability = steady(vector_to_array(col("probability"))[1])
    classified = classify_terms(relations, _build_witness_terms(), model).drop(
        "prediction"
    )
    return classified.withColumns(
        {"probability": probability, "accepted": probability >= 0.5}
    )


def fit_stance_model(mentions: DataFrame) -> TermModel:
    """Fit a classifier that predicts the ``stance`` of a ``sentence`` from unigrams and bigrams."""
    labelled = mentions.filter(col("stance").isin(STANCES) & isnotnull("sentence"))
    examples = labelled.withColumn(
        "label", array_position(lit(STANCES), col("stance")) - 1
    )
    return fit_terms(
        examples, unigrams_and_bigrams("sentence"), len(STANCES), penalty=0.01
    )


def predict_stances(mentions: DataFrame, model: TermModel) -> DataFrame:
    """Return mentions with a non-null sentence, adding ``predicted_stance`` for witness hooks."""
    with_sentence = mentions.filter("sentence IS NOT NULL")
    classified = classify_terms(with_sentence, unigrams_and_bigrams("sentence"), model)
    stance = lit(STANCES)[col("prediction").cast("int")]
    return classified.withColumn("predicted_stance", stance).drop(
        "prediction", "probability"
    )


def _build_witness_terms() -> Column:
    """Build feature terms per polarity: distinct witnesses, their count and log-scaled repeats."""

    def build_terms(witness_col: str, polarity: str) -> Column:
        witness_terms = transform(
            items(witness_col), lambda w: concat(lit(polarity), lower(trim(w)))
        )
        distinct_terms = array_distinct(witness_terms)
        log_repeats = log2(size(witness_terms) - size(distinct_terms) + 1).cast("int")
        return concat(
            distinct_terms,
            array_repeat(lit(f"any {polarity}"), size(distinct_terms)),
            array_repeat(lit(f"again {polarity}"), log_repeats),
        )

    return concat(
        build_terms(POSITIVE_WITNESS_COL, "+"), build_terms(NEGATIVE_WITNESS_COL, "-")
    )
