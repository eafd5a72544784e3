"""URL filtering by explicit rules and by a tree of path templates learned for each host."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from linkscout.llm.corpus import null_safe_join, coalesce_empty, self_contained, staged

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Variable path parts detected by pattern alone: UUIDs and long hex ids, then any other digit run.
_IDENTIFIER = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_NUMBER = r"[0-9]+"

_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the URL."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class TemplatePolicy:
    """Settings for learning path templates and deciding which to block.

    Attributes:
        min_support: a segment that appears on fewer of a host's pages at a given depth is replaced
            with a wildcard.
        max_z: sibling segments merge if their bad-page rate is within this many standard errors of
            the rate for the rest of their parent.
        smoothing: the pseudocount that shrinks a template's rate towards its host's, and a host's
            rate towards the global rate.
        reject_at: the smoothed bad-page rate at or above which a template is blocked.
    """

    min_support: int = 5
    max_z: float = 2.0
    smoothing: float = 5.0
    reject_at: float = 0.6


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: TemplatePolicy = TemplatePolicy(),
) -> DataFrame:
    """Assign each page an allow or block verdict based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``pages`` has a ``page_id``, a ``url`` and an ``is_bad`` label, null if unknown; other columns
    are ignored. The longest matching rule takes precedence, with ties going to the first. If no
    rule matches, a page is blocked when its template's ``purity`` is at least ``policy.reject_at``.

    A null URL, or one without ``://``, has an empty host and path. If no page is labelled, purity
    is 0. Ids pass through unchanged, and duplicate rows are all counted. Path depth is not limited.
    Empty input returns no rows.
    """
    host, path = (
        regexp_extract(coalesce_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.select(
        "page_id", host.alias("host"), path.alias("path"), "is_bad"
    )
    normalised_path = regexp_replace(
        regexp_replace("path", _IDENTIFIER, "{id}"), _NUMBER, "{n}"
    )
    urls = staged(parsed_df.withColumn("shape", normalised_path))

    rule_cases = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    matched_rule = coalesce(*rule_cases, lit(None).cast("array<string>"))
    template_verdict = when(col("purity") >= policy.reject_at, "block").otherwise(
        "allow"
    )
    return urls.join(learn_templates(urls, policy), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


@self_contained
def learn_templates(urls: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each ``host`` and path ``shape``."""
    shapes_df = staged(
        urls.groupBy("host", "shape")
        .agg(
            *map(
                expr,
                ["count(*) pages", "count(is_bad) labelled", "count_if(is_bad) bad"],
            )
        )
        .withColumn("leaf", monotonically_increasing_id())
    )
    segments_df = _merge_similar(
        staged(_with_parent_hash(_generalise_segments(shapes_df, policy.min_support))),
        policy.max_z,
    )
    sorted_segments = sort_array(collect_list(struct("depth", "segment")))["segment"]
    paths_df = segments_df.groupBy("leaf").agg(
        array_join(sorted_segments, "/").alias("template")
    )
    templated_df = staged(shapes_df.join(paths_df, "leaf"))

    def smooth_bad_rate(prior: Column) -> Column:
        effective_count = col("labelled") + policy.smoothing
        return coalesce(
            try_divide(col("bad") + policy.smoothing * prior, effective_count), prior
        )

    global_rate = (
        shapes_df.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    host_priors_df = _sum_counts(shapes_df, "host").select(
        "host", smooth_bad_rate(lit(global_rate)).alias("prior")
    )
    template_stats_df = null_safe_join(
        _sum_counts(templated_df, "host", "template"), host_priors_df, "host"
    )
    purity_df = template_stats_df.select(
        "host", "template", smooth_bad_rate(col("prior")).alias("purity")
    )
    return null_safe_join(
        templated_df.select("host", "shape", "template"), purity_df, "host", "template"
    )


def _generalise_segments(shapes: DataFrame, min_support: int) -> DataFrame:
    """Explode each leaf into one ``segment`` per ``depth``, replacing rare ones with a wildcard."""
    segments_df = shapes.select(
        "leaf",
        "host",
        *_COUNT_COLUMNS,
        posexplode(split("shape", "/")).alias("depth", "segment"),
    )
    join_keys = ["host", "depth", "segment"]
    support_df = segments_df.groupBy(*join_keys).agg(F.sum("pages").alias("support"))
    generalised_segment = expr(
        f"if(support >= {min_support} OR segment = '', segment, '*')"
    )
    return null_safe_join(segments_df, support_df, *join_keys).withColumn(
        "segment", generalised_segment
    )


def _with_parent_hash(segments: DataFrame) -> DataFrame:
    """Add a ``parent`` column: a running hash of the host and all preceding segments."""
    prefix_window = (
        Window.partitionBy("leaf")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parent_hash = xxhash64(
        "host", bit_xor(xxhash64("depth", "segment")).over(prefix_window)
    )
    return segments.select(
        "leaf", *_COUNT_COLUMNS, "depth", "segment", parent_hash.alias("parent")
    )


def _merge_similar(segments: DataFrame, max_z: float) -> DataFrame:
    """Merge siblings into a wildcard if a two-proportion z-test cannot separate them from the rest."""
    branches_df = staged(_sum_counts(segments, "parent", "segment"))
    parents_df = _sum_counts(branches_df, "parent").selectExpr(
        "parent", "labelled AS all_labelled", "try_divide(bad, labelled) AS share"
    )
    variance = (
        "share * (1 - share) * labelled * (1 - try_divide(labelled, all_labelled))"
    )
    z_score = f"nvl(try_divide(abs(bad - share * labelled), sqrt({variance})), 0)"
    similar_df = null_safe_join(branches_df, parents_df, "parent").filter(
        f"segment != '' AND {z_score} <= {max_z}"
    )
    similar_df = staged(similar_df.select("parent", "segment"))
    sibling_counts_df = null_safe_join(
        similar_df, similar_df.groupBy("parent").count(), "parent"
    )
    merged_segment = expr("if(count > 1, '*', segment)")
    return null_safe_join(segments, sibling_counts_df, "parent", "segment").withColumn(
        "segment", merged_segment
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
