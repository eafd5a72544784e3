"""Mix sources to target weights by entropy balancing, using only DataFrame functions.

Among the sampling rates that meet every source's token target, the mix uses those that minimise
relative entropy to sampling each document once (Hainmueller, "Entropy balancing", 2012). The rates
have the form ``min(max_copies, exp(tilt * size))`` with one multiplier per source, so long
documents account for most of a source's upsampling or downsampling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_min,
    array_union,
    col,
    concat,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from linkscout.llm.corpus import (
    null_safe_join,
    coalesce_empty,
    row_key,
    self_contained,
    staged,
)
from linkscout.llm.words import WORD

# Newton's method stops when a source's expected tokens are within this relative error of target.
TOLERANCE = 1e-4
_MAX_ITERATIONS = 100

# Buckets per source for rounding fractional sampling rates, regardless of the document count.
_NUM_BUCKETS = 1024


@self_contained
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling rate and number of copies for each document.

    Null is treated as a regular source. A null or empty text has size 0 and gets no copies. Null
    and duplicate ids are allowed; duplicate rows are all counted and get the same number of
    copies. Empty input returns no rows.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source``. Other columns are ignored.
        weights: The ``weight`` of each ``source``. Sources without a weight are excluded.
        budget: Tokens to sample, as a multiple of the total token count.
        max_copies: Maximum copies of a document, and therefore of a source. A source's shortfall
            is redistributed to the other sources by weight.
        size: A document's token count. Defaults to the word count of the full text.
        seed: Sampling seed. The sample otherwise depends only on the input rows.

    Returns:
        ``key``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` for
        each input row.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "budget must not be negative, and max_copies must be at least 1"
        )
    size = (
        regexp_count(coalesce_empty(), lit(WORD))
        if size is None
        else greatest(size, lit(0))
    )
    doc_sizes = staged(
        docs.select(row_key(), "source", size.cast("bigint").alias("size"))
    )
    histogram = staged(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    source_stats = histogram.groupBy("source").agg(
        expr("sum(tokens) AS source_size"),
        expr("min(nullif(size, 0)) AS shortest"),
        expr("max(size) AS longest"),
        expr("try_divide(sum(double(tokens) * size), sum(tokens)) AS typical"),
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sources = staged(
        null_safe_join(source_stats, weights, "source").fillna(0.0, "weight")
    )
    tilts = _solve_tilts(
        histogram,
        _compute_token_targets(weighted_sources, budget, max_copies),
        max_copies,
    )
    doc_rates = null_safe_join(doc_sizes, tilts, "source").select(
        *doc_sizes.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )
    return _round_rates_to_copies(staged(doc_rates), seed)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, preserving all columns."""
    plan = plan_mix(docs, weights, **options).filter("copies > 0")
    keyed_docs = docs.select(row_key(), "source", struct("*").alias("doc"))
    copies = plan.select("key", "source", "copies").distinct()
    sampled = null_safe_join(keyed_docs, copies, "key", "source", how="inner")
    return sampled.selectExpr("doc", "explode(sequence(1, copies))").select("doc.*")


def _compute_token_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the token budget by weighted water-filling, capping each source at its limit."""
    limit = col("source_size") * float(max_copies)
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= limit
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        updated = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if updated[0] is None or updated[0] <= tokens_per_weight * (1 + 1e-12):
            return sources.withColumn(
                "target", least(col("weight") * tokens_per_weight, limit)
            )
        tokens_per_weight = updated[0]


def _sampling_rate(max_copies: int) -> Column:
    return expr(f"if(size = 0 OR target = 0, 0, least(exp(tilt * size), {max_copies}))")


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` by minimising the convex dual with Newton's method.

    The gradient and diagonal Hessian are sums over ``histogram``. The cap on copies makes the
    gradient non-smooth, so each source maintains a bracket around its ``tilt`` and falls back to
    bisection when a Newton step would leave it.
    """
    log_ratio = "nvl(ln(try_divide(target, source_size)), 0)"
    is_capped = f"target >= source_size * {max_copies}"
    source_cols = ["source", "source_size", "target"]
    state = targets.selectExpr(
        *source_cols,
        f"if({is_capped}, {max_copies}, {log_ratio} / typical) AS tilt",
        f"least({log_ratio} / shortest, {log_ratio} / longest) AS low",
        f"greatest({log_ratio} / shortest, {log_ratio} / longest) AS high",
    )
    for _ in range(_MAX_ITERATIONS):
        rates = null_safe_join(histogram, state, "source").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        derivatives = rates.groupBy(*source_cols, "tilt", "low", "high").agg(
            expr("sum(tokens * rate) - target AS gradient"),
            expr(f"sum(if(rate < {max_copies}, tokens * rate * size, 0)) AS curvature"),
        )
        bracketed = derivatives.selectExpr(
            *source_cols,
            "tilt",
            "if(gradient < 0, tilt, low) AS low",
            "if(gradient > 0, tilt, high) AS high",
            "tilt - try_divide(gradient, curvature) AS newton",
            f"abs(gradient) <= {TOLERANCE} * target AS solved",
        )
        step = (
            "if(newton > low AND newton < high, newton, sign(low) * sqrt(low * high))"
        )
        # Round to single precision so that summation order does not change results between runs.
        tilt = expr(f"if(solved, tilt, double(float({step})))")
        state = staged(bracketed.withColumn("tilt", tilt))
        if not state.filter("NOT solved").count():
            return state
    raise ArithmeticError(f"entropy balancing took over {_MAX_ITERATIONS} iterations")


def _round_rates_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round each rate down or up to ``copies``, keeping every source close to its target.

    Documents are ordered for an extra copy by Pareto sampling, which favours large fractional
    parts, and split into buckets. Each bucket that fits the remaining budget is rounded up. The
    smallest unselected bucket is then tried in three ways: added to the selection, swapped for a
    selected bucket, and moved to the front of the queue. The selection closest to the target is
    used.
    """
    uniform = f"((pmod(xxhash64({seed}, key), {2**32}) + 0.5D) / {2**32})"
    fraction = "(rate - floor(rate))"
    odds = f"{uniform} * (1 - {fraction})"
    pareto_score = f"{odds} / ({odds} + {fraction} * (1 - {uniform}))"
    bucket_id = f"if({fraction} > 0, int(floor({_NUM_BUCKETS} * {pareto_score})), NULL)"
    bucketed = doc_rates.withColumn("lot", expr(bucket_id))
    bucket_totals = bucketed.groupBy("source", "target", "lot").agg(
        expr("sum(size) AS tokens"), expr("sum(size * floor(rate)) AS certain")
    )
    queues = bucket_totals.groupBy("source", "target").agg(
        expr("target - sum(certain) AS unmet"),
        expr(
            "sort_array(collect_list(if(lot IS NULL, NULL, struct(lot, tokens)))) AS queue"
        ),
    )
    selected_buckets = (
        queues.withColumn(
            "queue", expr("transform(queue, it -> struct(it.tokens, it.lot))")
        )
        .withColumn("fitting", _select_fitting_buckets(col("queue")))
        .withColumn(
            "spare", F.slice(sort_array(array_except("queue", "fitting")), 1, 1)
        )
        .withColumn("excess", _sum_tokens(concat("fitting", "spare")) - col("unmet"))
        .select("source", explode_outer(_closest_outcome()["lot"]).alias("lot"))
        .withColumn("extra", isnotnull("lot").cast("int"))
    )
    return null_safe_join(bucketed, selected_buckets, "source", "lot").selectExpr(
        *doc_rates.columns, "floor(rate) + nvl(extra, 0) AS copies"
    )


def _select_fitting_buckets(queue: Column) -> Column:
    """Greedily select, in queue order, the buckets that fit the remaining budget (``unmet``)."""

    def add_if_fits(acc: Column, bucket: Column) -> Column:
        updated = struct(
            (acc["left"] - bucket["tokens"]).alias("left"),
            concat(acc["lots"], array(bucket)).alias("lots"),
        )
        return when(bucket["tokens"] <= acc["left"], updated).otherwise(acc)

    empty_selection = (
        array().cast("array<struct<tokens: bigint, lot: int>>").alias("lots")
    )
    return aggregate(
        queue, struct(col("unmet").alias("left"), empty_selection), add_if_fits
    )["lots"]


def _closest_outcome() -> Column:
    def find_closest(
        candidates: Column | str,
        count_tokens: Callable[[Column], Column],
        target_col: str,
    ) -> Column:
        distances = transform(
            candidates,
            lambda x: struct(
                F.abs(count_tokens(x) - col(target_col)), x.alias("option")
            ),
        )
        return array_min(distances)["option"]

    extended = concat("fitting", "spare")
    bucket_to_remove = find_closest(
        "fitting", lambda bucket: bucket["tokens"], "excess"
    )
    swapped = array_except(extended, array(bucket_to_remove))
    selections = array(
        "fitting",
        extended,
        swapped,
        _select_fitting_buckets(array_union("spare", "queue")),
    )
    return find_closest(selections, _sum_tokens, "unmet")


def _sum_tokens(lots: Column) -> Column:
    return aggregate(
        lots, lit(0).cast("bigint"), lambda acc, bucket: acc + bucket["tokens"]
    )
