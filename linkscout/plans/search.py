"""Plans that answer search requests and audit the name dictionary's match quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from linkscout.functions.columns import union_by_name
from linkscout.jobs import alerts
from linkscout.jobs.search import QUARANTINE, REQUESTS, answer_backlog, take_in_posts
from linkscout.operators import search
from linkscout.operators.edges import count_edges
from linkscout.operators.matching import normalize_names
from linkscout.operators.ranking import with_link_descriptions
from linkscout.operators.top_discoveries import strongest_links
from linkscout.plans import inputs
from linkscout.scratch import new_scratch_path
from linkscout.sources.store import TableStore
from linkscout.sources.tables import read_table


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw posts as requests, quarantine invalid ones and return each post's status."""
    posts_df = read_table(spark, data_dir, "request_posts")
    store = take_in_posts(posts_df, new_scratch_path(spark, "intake"))
    outcomes_df = union_by_name(store.read(REQUESTS), store.read(QUARANTINE))
    return outcomes_df.select(
        "post_id", "received_at", "recipient", "content", "status", "deliveries"
    )


def resolve_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search request to an entity and count the matching names."""
    requests_df = read_table(spark, data_dir, "search_requests")
    resolved_df = search.resolve_entities(
        requests_df, read_table(spark, data_dir, "disease_names")
    )
    return resolved_df.select("request_id", "name", "code", "matches")


def describe_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per description line for each code's top four novel links by weight."""
    top_links_df = strongest_links(inputs.edge_counts(spark, data_dir))
    described_df = with_link_descriptions(
        top_links_df, read_table(spark, data_dir, "disease_descriptions")
    )
    return described_df.select(
        "entity", "rank", "other", posexplode("lines").alias("pos", "line")
    )


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dictionary name, build the report returned when a search resolves to it."""
    top_links_df = strongest_links(inputs.edge_counts(spark, data_dir))
    findings_df = search.build_entity_findings(
        top_links_df, read_table(spark, data_dir, "disease_descriptions")
    )
    names_df = normalize_names(read_table(spark, data_dir, "disease_names"))
    reports_df = search.with_reports(
        names_df.withColumn("matched", col("name")), findings_df
    )
    return reports_df.selectExpr("matched AS name", "code", "status", "report")


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a response to the outbox for each search request, with its entity's top novel links."""
    return answer_backlog(
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "disease_names"),
        inputs.edge_counts(spark, data_dir),
        read_table(spark, data_dir, "disease_descriptions"),
        new_scratch_path(spark, "answers"),
    )


def changed_answer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for links that entered or left a user's top four results in the latest batch."""
    latest_batch_no = (
        read_table(spark, data_dir, "edge_lines").agg(F.max("batch_no")).first()[0] or 0
    )
    edges_df = inputs.edges(spark, data_dir)
    store = TableStore(spark, new_scratch_path(spark, "alerts"))
    alerts.alert_searchers(
        store,
        read_table(spark, data_dir, "search_requests"),
        read_table(spark, data_dir, "disease_names"),
        count_edges(edges_df.filter(edges_df.batch_no < latest_batch_no)),
        count_edges(edges_df),
        f"batch {latest_batch_no}",
    )
    return store.read(alerts.OUTBOX)


def shadowed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary names that resolve to the wrong entity even when searched in full."""
    return search.find_shadowed_names(read_table(spark, data_dir, "disease_names"))


def unmatched_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched search queries with spelling suggestions from the name dictionary."""
    requests_df = read_table(spark, data_dir, "search_requests")
    return search.find_unmatched_searches(
        requests_df, read_table(spark, data_dir, "disease_names")
    )
