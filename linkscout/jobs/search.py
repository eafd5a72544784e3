"""Jobs that ingest and answer search requests. Answers are written to tables; no email is sent."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkscout.concurrency import run_concurrently
from linkscout.jobs.export import export_strongest
from linkscout.operators.discovery import DEFAULT_CAPS, Caps, discover_for
from linkscout.operators.evidence import DEFAULT_BUNDLE, HookBundle
from linkscout.operators.matching import match_text
from linkscout.operators.ranking import top_links
from linkscout.operators.search import (
    answer_requests,
    build_entity_findings,
    parse_posts,
    with_reports,
)
from linkscout.operators.top_discoveries import strongest_discoveries
from linkscout.scratch import scratch_scope
from linkscout.sources.dictionaries import read_dictionary
from linkscout.sources.edge_list import EdgeList
from linkscout.sources.store import TableStore, Upsert
from linkscout.sources.tables import write_table

OUTBOX = "outbox"
REQUESTS = "requests"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class DictionaryPaths:
    """Paths to the JSON files of the three dictionaries."""

    names: str
    labels: str
    descriptions: str


@scratch_scope()
def search_entity(
    spark: SparkSession,
    text: str,
    edges: EdgeList,
    dictionaries: DictionaryPaths,
    export: str,
    output: str,
    caps: Caps = DEFAULT_CAPS,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> DataFrame:
    """Run one search and write its result row (``code``, ``status``, ``report``) to ``output``.

    If ``text`` matches an entity, also refresh the CSV at ``export``. Otherwise, write the status
    ``no_match`` without reading the edge list.
    """
    match = match_text(text, read_dictionary(spark, dictionaries.names, "names"))
    if match.isEmpty():
        no_match_sql = (
            "SELECT string(NULL) AS code, 'no_match' AS status, string(NULL) AS report"
        )
        return write_table(spark.sql(no_match_sql), output)

    edge_counts, labels, descriptions = run_concurrently(
        spark,
        lambda: edges.edge_counts(spark),
        lambda: read_dictionary(spark, dictionaries.labels, "labels"),
        lambda: read_dictionary(spark, dictionaries.descriptions, "descriptions"),
    )

    def write_answer() -> DataFrame:
        entity = match.selectExpr("code AS entity")
        links = top_links(discover_for(edge_counts, entity, caps, hooks))
        return write_table(
            with_reports(match, build_entity_findings(links, descriptions)), output
        )

    def refresh_export() -> None:
        export_strongest(
            strongest_discoveries(edge_counts, caps=caps, hooks=hooks), labels, export
        )

    return run_concurrently(spark, write_answer, refresh_export)[0]


@scratch_scope()
def answer_backlog(
    requests: DataFrame,
    names: DataFrame,
    edge_counts: DataFrame,
    descriptions: DataFrame,
    output: str,
    caps: Caps = DEFAULT_CAPS,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> DataFrame:
    """Answer a table of requests and upsert the results into ``outbox`` by ``request_id``."""
    queries = requests.select("request_id", "recipient", "content")
    answers = answer_requests(
        queries, names, edge_counts, descriptions, caps, hooks
    ).drop("content")
    store = TableStore(requests.sparkSession, output)
    store.commit({OUTBOX: Upsert(answers, ["request_id"])})
    return store.read(OUTBOX)


@scratch_scope()
def answer_and_export(
    requests: DataFrame,
    edges: EdgeList,
    dictionaries: DictionaryPaths,
    export: str,
    output: str,
    caps: Caps = DEFAULT_CAPS,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> DataFrame:
    """Answer requests using file sources, and refresh the CSV at ``export`` if any request matches.

    The same ``hooks`` filter both the answers and the export.
    """
    spark = requests.sparkSession
    readers = [
        partial(read_dictionary, spark, path, kind)
        for kind, path in vars(dictionaries).items()
    ]
    edge_counts, names, labels, descriptions = run_concurrently(
        spark, partial(edges.edge_counts, spark), *readers
    )
    outbox = answer_backlog(
        requests, names, edge_counts, descriptions, output, caps, hooks
    )
    if (
        not outbox.filter("code IS NOT NULL")
        .join(requests, "request_id", "left_semi")
        .isEmpty()
    ):
        export_strongest(
            strongest_discoveries(edge_counts, caps=caps, hooks=hooks), labels, export
        )
    return outbox


@scratch_scope()
def take_in_posts(posts: DataFrame, output: str) -> TableStore:
    """Deduplicate and parse posts, upserting into ``requests`` or ``quarantine`` by ``post_id``."""
    deduplicated = posts.groupBy("post_id", "received_at", "body").agg(
        count("*").alias("deliveries")
    )
    parsed = parse_posts(deduplicated)
    valid = parsed.filter("status = 'ok'").drop("body")
    invalid = parsed.filter("status != 'ok'").drop("recipient", "content")
    store = TableStore(posts.sparkSession, output)
    store.commit(
        {REQUESTS: Upsert(valid, ["post_id"]), QUARANTINE: Upsert(invalid, ["post_id"])}
    )
    return store
