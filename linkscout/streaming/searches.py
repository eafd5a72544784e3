"""Streaming queries that answer search requests and track sessions and trending codes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from linkscout.functions.columns import union_by_name
from linkscout.functions.times import to_micros, micros_between, time_bucket, utc_day
from linkscout.jobs.search import OUTBOX, QUARANTINE
from linkscout.operators.discovery import DEFAULT_CAPS, Caps
from linkscout.operators.evidence import DEFAULT_BUNDLE, HookBundle
from linkscout.operators.ordering import top_k_per_group
from linkscout.operators.search import (
    answer_from_findings,
    build_entity_findings,
    parse_posts,
    resolve_entities,
)
from linkscout.operators.top_discoveries import strongest_links
from linkscout.scratch import materialize
from linkscout.sources.store import Append, Change, TableStore, Upsert
from linkscout.streaming.name_index import NameIndex
from linkscout.streaming.runner import start_store_stream

SESSIONS = "sessions"
SESSION_DAYS = "session_days"
ACTIVITY = "activity"
TRENDING = "trending"
DEMAND = "demand"

SESSION_GAP = timedelta(minutes=30)


def start_search_service(
    posts: DataFrame,
    names: DataFrame,
    edge_counts: DataFrame,
    descriptions: DataFrame,
    output: str,
    caps: Caps = DEFAULT_CAPS,
    interval: str | None = None,
    hooks: HookBundle = DEFAULT_BUNDLE,
) -> list[StreamingQuery]:
    """Append one answer per ``post_id`` to the ``outbox`` table.

    Invalid posts get a ``bad_request`` response and are written to ``quarantine``. Discovery runs
    once at startup, so each micro-batch only resolves entities and looks up their findings.
    Redelivered posts are deduplicated against the outbox for their ``received_on`` date, which
    avoids unbounded streaming state.
    """
    findings = build_entity_findings(
        strongest_links(edge_counts, caps=caps, hooks=hooks), descriptions
    )
    name_index = NameIndex(names)
    id_cols = ["post_id", "received_on"]

    def answer_posts(batch_df: DataFrame, store: TableStore) -> dict[str, Change]:
        if OUTBOX in store:
            answered_df = store.read(OUTBOX, among=batch_df.select(*id_cols))
            batch_df = batch_df.join(answered_df, "post_id", "left_anti")
        parsed_df = parse_posts(batch_df)
        valid_df = parsed_df.filter("status = 'ok'").select(
            *id_cols, "recipient", "content"
        )
        invalid_df = parsed_df.filter("status != 'ok'")
        answers = answer_from_findings(
            valid_df, name_index.candidates(valid_df), findings
        ).drop("content")
        error_responses = invalid_df.selectExpr(*id_cols, "'bad_request' AS status")
        return {
            OUTBOX: Append(
                union_by_name(answers, error_responses), index_by=["received_on"]
            ),
            QUARANTINE: Append(
                invalid_df.select("post_id", "received_at", "body", "status")
            ),
        }

    dated_posts = posts.withColumn("received_on", utc_day("received_at"))
    return [
        start_store_stream(
            dated_posts,
            output,
            answer_posts,
            interval,
            condense=lambda df: df.distinct(),
        )
    ]


def start_sessions(
    requests: DataFrame,
    output: str,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the ``sessions`` table, grouping each recipient's requests at most ``gap`` apart.

    Late requests are never dropped. Only sessions adjacent to new requests are recomputed from
    their stored activity. If a late request merges two sessions, the later one is deleted.
    """
    session_key = ["recipient", "started_at"]
    recipient_day_key = ["recipient", "day"]

    def aggregate_by_slot(batch_df: DataFrame) -> DataFrame:
        slot = time_bucket("received_at", gap).alias("slot")
        return batch_df.groupBy(*recipient_day_key, slot, "text").agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("requests"),
        )

    def read_overlapping(
        store: TableStore, table: str, time_ranges: DataFrame
    ) -> DataFrame:
        """Read stored rows that overlap the bounds of ``time_ranges`` per recipient and day."""
        bound_aggs = [
            F.min("started_at").alias("since"),
            F.max("ended_at").alias("until"),
        ]
        bounds = materialize(
            _explode_by_day(time_ranges).groupBy(*recipient_day_key).agg(*bound_aggs)
        )
        stored_df = store.read(table, among=bounds.select(*recipient_day_key)).join(
            bounds, recipient_day_key
        )
        return stored_df.filter("ended_at >= since AND started_at <= until").drop(
            "since", "until"
        )

    def upsert_sessions(
        new_activity: DataFrame, store: TableStore
    ) -> dict[str, Change]:
        affected_sessions = new_activity.select(*session_key, "ended_at").limit(0)
        activity = new_activity
        if SESSIONS in store:
            padding = expr(f"INTERVAL {to_micros(gap)} MICROSECONDS")
            padded_bounds = {
                "started_at": col("started_at") - padding,
                "ended_at": col("ended_at") + padding,
            }
            adjacent_sessions = read_overlapping(
                store, SESSION_DAYS, new_activity.withColumns(padded_bounds)
            )
            affected_sessions = materialize(adjacent_sessions.drop("day").distinct())
            activity = new_activity.unionByName(
                materialize(read_overlapping(store, ACTIVITY, affected_sessions))
            )
        sessions = materialize(_sessionize(activity, gap))
        updates = union_by_name(
            sessions, affected_sessions.join(sessions, session_key, "left_anti")
        )
        session_days = _explode_by_day(updates).selectExpr(
            *session_key, "nvl2(requests, ended_at, NULL) AS ended_at", "day"
        )
        return {
            SESSIONS: Upsert(updates, session_key, isnull("requests")),
            SESSION_DAYS: Upsert(
                session_days,
                [*session_key, "day"],
                isnull("ended_at"),
                index_by=["day"],
            ),
            ACTIVITY: Append(new_activity, index_by=["day"]),
        }

    searches = requests.selectExpr(
        "lower(trim(recipient)) AS recipient", "received_at", "lower(content) AS text"
    ).filter("recipient != ''")
    searches = searches.withColumn("day", utc_day("received_at"))
    return [
        start_store_stream(
            searches, output, upsert_sessions, interval, condense=aggregate_by_slot
        )
    ]


def start_trending(
    requests: DataFrame,
    names: DataFrame,
    output: str,
    size: int = 10,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the ``trending`` table of the ``size`` most requested codes per UTC day."""
    key_cols = ["search_day", "code"]
    name_index = NameIndex(names)

    def count_by_day(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("search_day", "content").count()

    def upsert_trending(
        search_counts: DataFrame, store: TableStore
    ) -> dict[str, Change]:
        resolved_df = resolve_entities(
            search_counts, name_index.candidates(search_counts)
        )
        new_counts = resolved_df.filter("code IS NOT NULL").select(*key_cols, "count")
        affected_days = materialize(search_counts.select("search_day").distinct())
        stored_counts = store.read(DEMAND, like=new_counts, among=affected_days)
        total_counts = materialize(
            union_by_name(new_counts.withColumn("is_new", lit(True)), stored_counts)
            .groupBy(*key_cols)
            .agg(F.sum("count").alias("count"), F.max("is_new").alias("changed"))
        )
        # Counts only increase, so a day's ranking never shrinks and no ranks need to be deleted.
        top_codes = top_k_per_group(
            total_counts, ["search_day"], [desc("count"), "code"], size
        )
        trending = top_codes.selectExpr(
            "search_day", "rank", "code", "count AS requests"
        )
        return {
            TRENDING: Upsert(trending, ["search_day", "rank"]),
            DEMAND: Upsert(
                total_counts.filter("changed").drop("changed"),
                key_cols,
                index_by=["search_day"],
            ),
        }

    searches = requests.select(utc_day("received_at").alias("search_day"), "content")
    return [
        start_store_stream(
            searches, output, upsert_trending, interval, condense=count_by_day
        )
    ]


def _explode_by_day(time_ranges: DataFrame) -> DataFrame:
    """Explode each row into one per UTC ``day`` from ``started_at`` through ``ended_at``."""
    days = sequence(utc_day("started_at"), utc_day("ended_at"))
    return time_ranges.withColumn("day", explode(days))


def _sessionize(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Build sessions from activity bucketed into time slots of width ``gap``.

    A recipient's requests within a slot always share a session, so only slots need sorting. Each
    window partition holds one row per slot, regardless of the recipient's request volume.
    """
    bound_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    recipient_window = Window.partitionBy("recipient").orderBy("slot")
    idle_micros = micros_between(lag("ended_at").over(recipient_window), "started_at")
    slot_sessions = (
        activity.groupBy("recipient", "slot")
        .agg(*bound_aggs)
        .withColumn("opens", idle_micros > to_micros(gap))
        .select(
            "recipient",
            "slot",
            count_if("opens").over(recipient_window).alias("session"),
        )
    )
    return (
        activity.join(materialize(slot_sessions), ["recipient", "slot"])
        .groupBy("recipient", "session")
        .agg(
            *bound_aggs,
            F.sum("requests").alias("requests"),
            count_distinct("text").alias("texts"),
        )
        .drop("session")
    )
