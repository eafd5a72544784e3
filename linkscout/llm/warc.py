"""WARC archives: a writer that deduplicates payloads and a reader that tolerates corruption."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkscout.filesystem import hadoop_path
from linkscout.llm.corpus import (
    content_hash,
    null_safe_join,
    first_row_per_key,
    coalesce_empty,
)
from linkscout.llm.warc_records import (
    build_record,
    gzip_member,
    salvage_records,
    sha1_base32,
)
from linkscout.llm.words import BATCH_BYTES, split_batches
from linkscout.sources.tables import write_table

# The profile URI that the WARC standard defines for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_ENTRY_SCHEMA = (
    "file string, offset bigint, length bigint, problem string, fields map<string, string>,"
    " payload binary, payload_digest string"
)

# Approximate size of an entry, excluding its payload.
_ENTRY_BYTES = 1024


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    target_file_bytes: int = 64 << 20,
) -> None:
    """Write one record per row of ``pages`` to ``.warc.gz`` files in the new directory ``path``.

    Among pages with identical ``html``, the one with the smallest ``page_id`` is written as a
    response record and the rest as revisit records. Each archive holds about ``target_file_bytes``
    of payloads, and payloads are never split or truncated.

    Null html becomes an empty payload, and a null ``url`` becomes ``about:blank``. Null ids sort
    last. Rows that tie for the smallest id are all responses. Other columns are ignored, and empty
    input produces a directory with no records.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce_empty("html").cast("binary").alias("payload")
    hashed_df = pages.select(
        "page_id", "url", payload, content_hash("html").alias("content")
    )
    first_ids_df = hashed_df.groupBy("content").agg(F.min("page_id").alias("first_id"))

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            compressed = b"".join(
                gzip_member(_build_page_record(warc_date, **row))
                for row in batch.to_pylist()
            )
            if not compressed.endswith(b"\0"):
                compressed += gzip_member(b"")
            yield pa.record_batch({"value": [compressed[:-1]]})

    # Spark's text writer commits files on any file system, but appends a separator to each row. A
    # gzip member ends with the high byte of its size, so drop that zero byte and let lineSep add it.
    joined_df = null_safe_join(hashed_df, first_ids_df, "content").drop("content")
    writer = (
        joined_df.mapInArrow(serialise_batches, "value binary")
        .selectExpr("string(value)")
        .write
    )
    rows_per_file = max(target_file_bytes // BATCH_BYTES, 1)
    writer.option("maxRecordsPerFile", rows_per_file).text(
        path, compression="none", lineSep="\0"
    )
    fs, output_dir = hadoop_path(pages.sparkSession, path)
    for file in (status.getPath() for status in fs.listStatus(output_dir)):
        if file.getName().endswith(".txt"):
            fs.rename(
                file,
                output_dir.suffix(f"/{file.getName().removesuffix('.txt')}.warc.gz"),
            )


def scan_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 1 << 30
) -> DataFrame:
    """Return one row per valid record and per gap (unreadable range) in the archives at ``path``.

    All rows have a ``file``, ``offset`` and ``length``. A gap has a ``problem``. A record has its
    header ``fields`` keyed by lowercase name and, unless it is a revisit, its ``payload`` and the
    ``payload_digest`` computed from it.

    Archives may be uncompressed or gzipped, regardless of file name. Each is read by one task and
    must fit in its memory. A gzip member that inflates beyond ``max_member_bytes`` is reported as a
    gap.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for entry in salvage_records(content.as_py(), max_member_bytes):
                    entries.append({**entry, "file": file})
                    buffered_bytes += len(entry.get("payload", b"")) + _ENTRY_BYTES
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(entries, schema)
                        entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, schema)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select("path", "content").mapInArrow(parse_archives, _ENTRY_SCHEMA)


def quarantine_gaps(entries: DataFrame, path: str) -> DataFrame:
    """Write the gaps in ``entries`` to a quarantine table at ``path`` and return the valid records."""
    gaps_df = entries.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )
    write_table(gaps_df, path)
    return entries.where("problem IS NULL").drop("problem")


def extract_archived_pages(records: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per response or revisit record, resolving revisits to their responses.

    The output has ``page_id``, ``url``, ``record_type``, ``refers_to`` and the ``content_cols``.
    A revisit takes its ``content_cols``, such as ``payload``, from the response it refers to. If
    that response is missing, those columns and ``refers_to`` are null.
    """
    pages_df = records.selectExpr(
        "try_cast(fields['page-id'] AS bigint) AS page_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-type'] AS record_type",
        "fields[if(fields['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS origin",
        *content_cols,
    )
    responses_df = pages_df.where("record_type = 'response'")
    origins_df = first_row_per_key(responses_df, ["origin"], "page_id")
    origins_df = origins_df.select(
        "origin", col("page_id").alias("refers_to"), *content_cols
    )
    revisits_df = null_safe_join(
        pages_df.where("record_type = 'revisit'").drop(*content_cols),
        origins_df,
        "origin",
    )
    return revisits_df.unionByName(responses_df, allowMissingColumns=True).drop(
        "origin"
    )


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    first_id: int | None,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = page_id != first_id
    response_id = _record_id(first_id, digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            _record_id(page_id, digest, url) if is_revisit else response_id
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": response_id if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    return build_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id that is stable across task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(key_parts)).urn}>"
