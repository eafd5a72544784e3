"""Write a stream to a table store with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkscout.scratch import materialize, scratch_scope
from linkscout.sources.store import Change, TableStore

_SOURCE = "stream"

BatchHandler = Callable[[DataFrame, TableStore], Mapping[str, Change]]


def stream_writer(
    stream_df: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints under ``output``, so data and checkpoint move together."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output}/_checkpoint"
    ).trigger(**trigger)


def start_store_stream(
    stream_df: DataFrame,
    output: str,
    batch_handler: BatchHandler,
    interval: str | None,
    output_mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes to the store at ``output``.

    Each batch is optionally pre-aggregated by ``condense``, materialized, and passed to
    ``batch_handler``, which returns the changes. Spark replays batches it has not recorded as
    complete. The store saves each batch ID with its changes, which makes replays idempotent.
    """
    spark = stream_df.sparkSession

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must still be evaluated so that Spark saves its own state. Materializing
        # into the caller's session restores AQE, which is disabled for stateful streams.
        materialized_df = materialize(
            condense(batch_df) if condense else batch_df, session=spark
        )
        store = TableStore(spark, output)
        if not store.has_applied(_SOURCE, batch_id) and not (
            store.version and materialized_df.isEmpty()
        ):
            store.commit(batch_handler(materialized_df, store), _SOURCE, batch_id)

    return (
        stream_writer(stream_df, output, interval)
        .outputMode(output_mode)
        .foreachBatch(commit_batch)
        .start()
    )


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
