"""Test whether candidate code pairs co-occur in patient records more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    explode,
    factorial,
    lit,
    ln,
    pi,
    sequence,
    sqrt,
    when,
)

from linkscout.operators.ordering import with_global_rank
from linkscout.operators.similarity import with_neighborhood_overlap
from linkscout.scratch import materialize


def build_patient_histories(
    observations: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Materialize the distinct, non-null (``patient_id``, ``code``) rows from both code columns."""
    code = explode(array(first_col, second_col)).alias("code")
    return materialize(observations.select("patient_id", code).dropna().distinct())


def compute_comorbidity(
    pairs: DataFrame, histories: DataFrame, fdr: float = 0.05
) -> DataFrame:
    """Add patient counts, ``relative_risk`` and ``significant`` to pairs of distinct, observed codes.

    Significance uses a Poisson test on the shared patient count, with the Benjamini-Hochberg
    procedure controlling the false discovery rate at ``fdr``.
    """
    patient_count = histories.select("patient_id").distinct().count()
    code_patients = histories.selectExpr("code AS node", "patient_id AS neighbor")
    overlap_counts = with_neighborhood_overlap(
        pairs.filter("a_node != b_node"), code_patients
    )
    expected = col("a_degree").cast("double") * col("b_degree") / max(patient_count, 1)
    pair_stats = materialize(
        overlap_counts.select(
            *pairs.columns,
            col("a_degree").alias("patients_a"),
            col("b_degree").alias("patients_b"),
            col("shared").alias("patients_both"),
            (col("shared") / expected).alias("relative_risk"),
            poisson_tail_probability(col("shared"), expected).alias("chance"),
        )
    )
    nominally_significant = pair_stats.filter(col("chance") <= fdr)
    ranked = with_global_rank(nominally_significant, ["chance", "a_node", "b_node"])
    passing_pairs = ranked.filter(
        col("chance") <= fdr * col("rank") / max(pair_stats.count(), 1)
    )
    p_value_threshold = lit(passing_pairs.agg(F.max("chance")).first()[0])
    is_significant = (col("chance") <= p_value_threshold).eqNullSafe(True)
    return pair_stats.withColumn("significant", is_significant).drop("chance")


def poisson_tail_probability(count: Column, mean: Column) -> Column:
    """Return P(X >= ``count``) for a Poisson variable X with the given ``mean``.

    The result is null unless ``count`` exceeds ``mean``, as the probability is otherwise over 0.5.
    """
    k = count.cast("double")
    stirling = k * ln(k) - k + ln(2 * pi() * k) / 2 + 1 / (12 * k) - 1 / (360 * k**3)
    log_factorial = when(count <= 20, ln(factorial(count.cast("int")))).otherwise(
        stirling
    )
    # Successive terms have ratio mean / (count + i) and are negligible past ten standard deviations.
    term_indices = sequence((50 + 10 * sqrt(mean)).cast("int"), lit(1))
    series_sum = aggregate(
        term_indices, lit(1.0), lambda acc, i: 1 + acc * mean / (k + i)
    )
    return when(count > mean, exp(k * ln(mean) - mean - log_factorial) * series_sum)
