"""Plans that run a streaming job over all files of a source table and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscout.jobs.refresh import NOVEL
from linkscout.jobs.search import OUTBOX
from linkscout.plans import inputs
from linkscout.scratch import new_scratch_path
from linkscout.sources.store import TableStore
from linkscout.sources.tables import read_table, stream_table
from linkscout.streaming import edges, observations, searches
from linkscout.streaming.runner import await_streams


def stream_known_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known relations with the first and last batch in which each appeared."""
    stream_df = stream_table(spark, data_dir, "edge_lines")
    output_path = new_scratch_path(spark, "known")
    await_streams(
        edges.start_known_relations(
            stream_df, output_path, new_scratch_path(spark, "quarantine")
        )
    )
    return TableStore(spark, output_path).read(edges.KNOWN)


def stream_novel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the novel pairs, updated as edge lines arrive."""
    stream_df = stream_table(spark, data_dir, "edge_lines")
    output_path = new_scratch_path(spark, "novel")
    await_streams(edges.start_novel_pairs(stream_df, output_path))
    return TableStore(spark, output_path).read(NOVEL)


def stream_confirmed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each link predicted by two-hop walks before it was first observed."""
    stream_df = stream_table(spark, data_dir, "edge_lines")
    output_path = new_scratch_path(spark, "alerts")
    await_streams(edges.start_confirmations(stream_df, output_path))
    return TableStore(spark, output_path).read(edges.ALERTS)


def stream_validated_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest validation result for each diagnosis pair."""
    stream_df = stream_table(spark, data_dir, "co_diagnoses")
    output_path = new_scratch_path(spark, "verdicts")
    await_streams(observations.start_verdicts(stream_df, output_path))
    return TableStore(spark, output_path).read(observations.VERDICTS)


def stream_pair_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly weight and total cost per diagnosis pair, excluding late observations."""
    stream_df = stream_table(spark, data_dir, "co_diagnoses")
    output_path = new_scratch_path(spark, "weeks")
    await_streams(observations.start_weekly_relations(stream_df, output_path))
    return TableStore(spark, output_path).read(observations.WEEKS)


def stream_patient_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-hop diagnosis walks formed by observations of the same patient within 30 days."""
    stream_df = stream_table(spark, data_dir, "co_diagnoses")
    output_path = new_scratch_path(spark, "walks")
    await_streams(observations.start_patient_walks(stream_df, output_path))
    return TableStore(spark, output_path).read(observations.WALKS)


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's searches, splitting on inactivity gaps longer than 30 minutes."""
    stream_df = stream_table(spark, data_dir, "search_requests")
    output_path = new_scratch_path(spark, "sessions")
    await_streams(searches.start_sessions(stream_df, output_path))
    return TableStore(spark, output_path).read(searches.SESSIONS)


def stream_trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most searched codes per day."""
    stream_df = stream_table(spark, data_dir, "search_requests")
    output_path = new_scratch_path(spark, "trending")
    names_df = read_table(spark, data_dir, "disease_names")
    await_streams(searches.start_trending(stream_df, names_df, output_path))
    return TableStore(spark, output_path).read(searches.TRENDING)


def request_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search service's outbox, with exactly one response per raw post."""
    output_path = new_scratch_path(spark, "service")
    service_query = searches.start_search_service(
        stream_table(spark, data_dir, "request_posts"),
        read_table(spark, data_dir, "disease_names"),
        inputs.edge_counts(spark, data_dir),
        read_table(spark, data_dir, "disease_descriptions"),
        output_path,
    )
    await_streams(service_query)
    return TableStore(spark, output_path).read(OUTBOX).drop("received_on")
