"""The subpackage's operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm.decontaminate import find_passages
from ratehouse.llm.exact_copies import lower_ascii, mark_copies
from ratehouse.llm.license_scan import scan_licenses
from ratehouse.llm.mixing import mix_sources
from ratehouse.llm.near_text import near_duplicates
from ratehouse.llm.quality import classify_quality
from ratehouse.llm.secret_scan import scan_secrets
from ratehouse.llm.sharding import shard_rows
from ratehouse.llm.url_filter import filter_urls
from ratehouse.llm.vector_links import link_vectors
from ratehouse.llm.warc import read_archives, resolve_revisits, write_archives
from ratehouse.session import new_work_path
from ratehouse.sources.tables import table_path

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as often as a flattened mix of sources reads it, no source more than twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=2.0).select("doc_id", "source", "tokens", "pass", "block")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and text checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(docs, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return near_duplicates(_table(spark, folder, "documents")).select("doc_id", "group_id", "kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated archives and list what the archives hold."""
    path = new_work_path(spark, "archives")
    write_archives(resolve_revisits(_table(spark, folder, "pages")), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return classify_quality(docs, _table(spark, folder, "labels")).select("doc_id", "held_out", "score", "predicted")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                          _table(spark, folder, "benchmark"), drop_text=True)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated", F.size("near_ids").cast("long").alias("n_near"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9."""
    return link_vectors(_table(spark, folder, "embeddings"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, with a digest of every text."""
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))).cast("binary"), 256)
    docs = _table(spark, folder, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
