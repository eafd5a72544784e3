"""Temporal link prediction: train on past link formation to score candidate pairs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit

from linkscout.functions.pairs import PAIR_COLUMNS
from linkscout.functions.times import DAY, to_micros, micros_between
from linkscout.learning.classifier import NumericModel, fit_numeric
from linkscout.operators.edges import explode_both_directions
from linkscout.operators.undirected import compute_link_scores
from linkscout.scratch import materialize

FEATURES = (
    "ln(shared)",
    "jaccard",
    "ln(jaccard)",
    "ln(adamic_adar)",
    "ln(resource_allocation)",
    "ln(least(a_degree, b_degree))",
    "ln(greatest(a_degree, b_degree))",
    "log1p(days_since_last_shared)",
    "log1p(days_since_first_shared)",
)


def build_timestamped_adjacency(
    df: DataFrame, source: str, target: str, time_col: str, cutoff: datetime
) -> DataFrame:
    """Build an adjacency table from rows before ``cutoff``, with each link's ``formed_at`` time."""
    history = df.filter((col(time_col) < cutoff) & (col(source) != col(target)))
    links = history.select(explode_both_directions(source, target), time_col).groupBy(
        "node", "neighbor"
    )
    return materialize(links.agg(F.min(time_col).alias("formed_at")))


def fit_link_model(
    adjacency: DataFrame, now: datetime, holdout: timedelta = timedelta(weeks=5)
) -> NumericModel:
    """Fit a model on candidates as of ``now - holdout``, labelled by whether they later linked."""
    cutoff = now - holdout
    candidates = _build_candidate_features(
        adjacency.filter(col("formed_at") < cutoff), cutoff
    )
    new_links = adjacency.filter(col("formed_at") >= cutoff).toDF(
        *PAIR_COLUMNS, "formed_at"
    )
    outcomes = candidates.join(new_links, PAIR_COLUMNS, "left")
    return fit_numeric(outcomes.withColumn("label", isnotnull("formed_at")), FEATURES)


def score_candidates(
    adjacency: DataFrame, now: datetime, model: NumericModel
) -> DataFrame:
    """Predict the link ``probability`` for every unlinked pair with ``shared`` neighbours."""
    probability = model.probability().alias("probability")
    return _build_candidate_features(adjacency, now).select(
        *PAIR_COLUMNS, "shared", probability
    )


def _build_candidate_features(adjacency: DataFrame, as_of: datetime) -> DataFrame:
    age_days = micros_between(
        greatest("a_formed_at", "b_formed_at"), lit(as_of)
    ) / to_micros(DAY)
    return compute_link_scores(
        adjacency,
        F.min(age_days).alias("days_since_last_shared"),
        F.max(age_days).alias("days_since_first_shared"),
    )
