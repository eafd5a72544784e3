"""Queries that run each corpus operator on a full table in a data directory and summarise it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from linkscout.llm import warc
from linkscout.llm.corpus import coalesce_empty, read_corpus, staged
from linkscout.llm.lines import dedup_lines
from linkscout.llm.minhash import DocumentSimilarity, near_duplicates
from linkscout.llm.mixing import plan_mix
from linkscout.llm.packing import chunk_documents, pack_pieces
from linkscout.llm.quality import evaluate_quality
from linkscout.llm.secret_scan import BASE_RULES, RULES, BlobLedger
from linkscout.llm.substrings import remove_repeats
from linkscout.llm.threshold_search import quantise, top_inner_products
from linkscout.llm.urls import UrlRule, filter_urls
from linkscout.llm.vocabularies import BYTE_BPE_FILE, ByteBpeVocabulary, vocabulary_file
from linkscout.operators.ordering import with_global_rank
from linkscout.scratch import new_scratch_path
from linkscout.sources.store import TableStore

# Weights assigned to sources round-robin, and the mix's token budget and per-document copy limit.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"budget": 1.5, "max_copies": 2}

SEQUENCE_TOKENS = 1024
END_ID = 0

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Weak spam signals: common spam keywords, and many runs of decorative symbols.
_SPAM_WORDS = r"(?i)\b(bets|betting|casino|jackpot|payday|pills|porn|viagra)\b"
_DECORATION, _MAX_DECORATIONS = r"[!#$%&*]{2,}", 10


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and summarise each as read back by the fault-tolerant reader."""
    scratch_dir = new_scratch_path(spark, "warc")
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"), f"{scratch_dir}/archives"
    )
    entries = warc.scan_archives(spark, f"{scratch_dir}/archives")
    metadata = entries.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    ).drop("payload")
    records = warc.quarantine_gaps(staged(metadata), f"{scratch_dir}/gaps")
    return warc.extract_archived_pages(
        records, "payload_bytes", "payload_digest"
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    similarity = DocumentSimilarity(shingle_words=3, threshold=0.85)
    return near_duplicates(read_corpus(spark, data_dir), similarity).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a weighted mix 1.5 times the corpus size."""
    docs = read_corpus(spark, data_dir)
    return plan_mix(docs, assign_round_robin_weights(docs), **MIX_OPTIONS).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document, starting from an empty ledger.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    ledger = BlobLedger(TableStore(spark, new_scratch_path(spark, "ledger")), rules)
    scanned = ledger.scan(read_corpus(spark, data_dir).select("doc_id", "text"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    return packing_layout(read_corpus(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word spans that occur in an earlier document."""
    normalised_text = trim(
        regexp_replace(coalesce_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(read_corpus(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))
    return deduplicated.select("doc.doc_id", "n_lines", "n_removed", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to the spam rate of its path template."""
    has_excess_symbols = regexp_count("html", lit(_DECORATION)) > _MAX_DECORATIONS
    is_spam = has_excess_symbols | col("html").rlike(_SPAM_WORDS)
    pages = read_corpus(spark, data_dir, "pages").withColumn("is_bad", is_spam)
    return filter_urls(pages, URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = staged(
        embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokeniser metrics and quality filter result."""
    evaluated = evaluate_quality(read_corpus(spark, data_dir))
    leading_cols = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return evaluated.select(
        "key.doc_id", *leading_cols, *evaluated.drop("key", *leading_cols).columns
    )


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point, nulls last."""
    sources = staged(docs.select("source").distinct())
    ranked = with_global_rank(sources, [asc_nulls_last("source")])
    weight_idx = ((col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_idx].alias("weight")
    )


def packing_layout(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return the packed chunks of ``docs`` with a token id checksum and, optionally, ``ids``."""
    vocabulary = ByteBpeVocabulary(vocabulary_file(BYTE_BPE_FILE))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    optional_cols = ["ids"] if with_ids else []
    chunks = chunk_documents(docs, vocabulary, SEQUENCE_TOKENS, END_ID)
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).select(
        *columns, *optional_cols
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS).select(
        *columns, "sequence_id", "offset", *optional_cols
    )
