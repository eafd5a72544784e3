"""Answer search requests by resolving texts to entities and reporting their novel links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from linkscout.functions.json_objects import as_text, member, with_json_members
from linkscout.operators.discovery import DEFAULT_CAPS, Caps
from linkscout.operators.evidence import DEFAULT_BUNDLE, HookBundle
from linkscout.operators.matching import (
    match_names,
    suggest_spellings,
    get_distinct_search_texts,
)
from linkscout.operators.ranking import with_link_descriptions
from linkscout.operators.top_discoveries import strongest_links
from linkscout.scratch import materialize


def parse_posts(posts: DataFrame) -> DataFrame:
    """Parse ``recipient`` and ``content`` from each post's JSON ``body``, and add a ``status``.

    The status is ``bad_json`` if the body is not a single object, ``bad_member`` unless ``to`` and
    ``content`` are both strings, and otherwise ``ok``. Both parsed columns are null unless ``ok``.
    """
    recipient, content = (as_text(member("members", key)) for key in ("to", "content"))
    parsed = with_json_members(posts).withColumns(
        {"recipient": recipient, "content": content}
    )
    is_valid = isnotnull("recipient") & isnotnull("content")
    status = (
        when(is_valid, "ok").when(isnull("members"), "bad_json").otherwise("bad_member")
    )
    validated_cols = {
        name: when(is_valid, col(name)) for name in ("recipient", "content")
    }
    return parsed.withColumns({**validated_cols, "status": status}).drop("members")


def resolve_entities(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Resolve each request's ``content`` to a ``name`` and ``code``, with a ``matches`` count.

    A name matches if it contains the content, ignoring case. The smallest name and code are chosen.
    """
    matches = match_names(get_distinct_search_texts(requests, "content"), names)
    return _join_on_content(requests, matches).fillna(0, ["matches"])


def build_entity_findings(top_links: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Build the ``findings`` for each ``code``: a weight and description lines per top link.

    Top links without a description are omitted and not replaced by lower-ranked links. The result
    is materialized for lookups.
    """
    described_links = with_link_descriptions(top_links, descriptions)
    paragraph = concat_ws("\n", expr("'weight ' || _weight"), "lines").alias(
        "paragraph"
    )
    paragraphs = collect_list(when(size("lines") > 0, struct("rank", paragraph)))
    by_code = described_links.groupBy(col("entity").alias("code"))
    return materialize(
        by_code.agg(sort_array(paragraphs)["paragraph"].alias("findings"))
    )


def with_reports(matches: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace the ``name`` of each match with a ``status`` and, if that is ``ok``, a ``report``."""
    has_findings = isnotnull("findings")
    report = when(has_findings, concat_ws("\n", "name", "findings"))
    status = when(has_findings, "ok").otherwise("no_results")
    joined = matches.join(findings, "code", "left")
    return joined.withColumns({"status": status, "report": report}).drop(
        "name", "findings"
    )


def answer_requests(
    requests: DataFrame,
    names: DataFrame,
    edge_counts: DataFrame,
    descriptions: DataFrame,
    caps: Caps = DEFAULT_CAPS,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> DataFrame:
    """Add ``code``, ``status`` and ``report`` to each request.

    The status is ``ok``, ``no_match`` or ``no_results``. Each distinct text is resolved once, and
    links are discovered only for the requested entities.
    """
    matches = match_names(get_distinct_search_texts(requests, "content"), names)
    entities = materialize(matches.selectExpr("code AS entity").distinct())
    links = strongest_links(edge_counts, caps=caps, entities=entities, hooks=hooks)
    return _build_answers(requests, matches, build_entity_findings(links, descriptions))


def answer_from_findings(
    requests: DataFrame, names: DataFrame, findings: DataFrame
) -> DataFrame:
    """Answer like ``answer_requests``, using full-graph output of ``build_entity_findings``."""
    return _build_answers(
        requests,
        match_names(get_distinct_search_texts(requests, "content"), names),
        findings,
    )


def find_shadowed_names(names: DataFrame) -> DataFrame:
    """Find names that resolve to a code other than their own, even when searched in full."""
    queries = names.filter("code IS NOT NULL AND name != ''").selectExpr(
        "*", "name AS content"
    )
    matches = match_names(
        get_distinct_search_texts(queries, "content"), names
    ).selectExpr("text", "name AS found_name", "code AS found_code")
    return (
        _join_on_content(queries, matches).filter("found_code != code").drop("content")
    )


def find_unmatched_searches(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Return each unmatched ``search_text`` with request statistics and a spelling suggestion."""
    search_stats = materialize(
        requests.filter("content != ''")
        .groupBy(lower("content").alias("text"))
        .agg(count("*").alias("requests"), F.max("received_at").alias("last_seen"))
    )
    unmatched = materialize(
        search_stats.join(match_names(search_stats, names), "text", "left_anti")
    )
    report = unmatched.join(suggest_spellings(unmatched, names), "text", "left")
    return report.withColumnRenamed("text", "search_text")


def _build_answers(
    requests: DataFrame, matches: DataFrame, findings: DataFrame
) -> DataFrame:
    reports = with_reports(matches.drop("matches"), findings)
    return _join_on_content(requests, reports).fillna("no_match", ["status"])


def _join_on_content(requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
    keyed = requests.withColumn("_text", lower("content"))
    return keyed.join(
        lookup_df.withColumnRenamed("text", "_text"), "_text", "left"
    ).drop("_text")
