"""Write pages as deduplicated WARC archives, and read archives back.

Payload digests decide which pages are revisits: of equal payloads the page with
the smallest id is stored as a response, the others as revisit records that name
it and carry no payload.  Only headers are shuffled to find them.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.llm.frames import column, staged

# Shorter payloads are always stored in full: a revisit record would save nothing.
LEAST_BYTES = 100
# Up to this many repeated payloads (about 150 bytes each) their digests are sent
# to the pages; beyond it the pages are shuffled by digest.
REPEATED_LIMIT = 500_000
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = {"WARC-Type": "record_type", "WARC-Target-URI": "url", "WARC-Payload-Digest": "payload_digest",
           "WARC-Page-ID": "page_id", "WARC-Refers-To-Page-ID": "refers_to"}


def resolve_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Headers of every page: page_id, url, payload_digest, payload_bytes, record_type, refers_to, payload.

    Revisits have a null payload.  A null page body is an empty payload.  Rows
    with a null id are always responses and never referred to; of rows that
    repeat the smallest id, all are responses.
    """
    body = F.coalesce(column(html), F.lit(""))
    rows = pages.select(column(page_id).cast("long").alias("page_id"), column(url).alias("url"),
                        F.sha2(body.cast("binary"), 256).alias("payload_digest"),
                        F.octet_length(body).cast("long").alias("payload_bytes"), body.alias("payload"))
    first = (rows.where((F.col("payload_bytes") >= LEAST_BYTES) & F.col("page_id").isNotNull())
             .groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    first = broadcast_if_small(staged(first.drop("n"), "repeated-payloads"), REPEATED_LIMIT)
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    return (rows.join(first, "payload_digest", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("first")))
            .withColumn("payload", F.when(~revisit, F.col("payload"))).drop("first"))


def _record(date: str) -> Column:
    """A WARC record without its closing two line ends, which the writer adds."""
    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(name + ": "), value, F.lit("\r\n"))).otherwise("")

    named = F.md5(F.concat_ws(":", F.col("page_id").cast("string"), "payload_digest").cast("binary"))
    record_id = F.regexp_replace(named, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    payload = F.coalesce("payload", F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", record_id),
        field("WARC-Date", F.lit(date)), field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Page-ID", F.col("page_id").cast("string")),
        field("WARC-Refers-To-Page-ID", F.col("refers_to").cast("string")),
        field("WARC-Profile", F.when(F.col("record_type") == "revisit", PROFILE)),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit(END), payload)


def write_archives(headers: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z",
                   records_per_file: int = 2000, bytes_per_file: int = 64 << 20) -> None:
    """Write one WARC record per row of ``resolve_revisits`` to files in the new folder ``path``.

    Spark's own text writer ends every record, so files are committed like any
    other output and can lie in any store.  It counts records, not bytes, so
    payloads too large for ``records_per_file`` of them are written apart, those of
    up to twice a size together and fewer to a file.  A file's payloads take at
    most ``bytes_per_file``, unless it holds a single one.
    """
    usual = max(1, bytes_per_file // records_per_file)
    stored = F.coalesce(F.octet_length("payload"), F.lit(0))
    halvings = F.when(stored <= usual, 0).otherwise(F.ceil(F.log2(stored / usual))).cast("int")
    # One number for each doubling of the size, so a few dozen at most.
    present = [r[0] for r in headers.select(halvings.alias("k")).distinct().collect()]
    for k in sorted({0, *present}):
        part = headers.where(halvings == k) if len(present) > 1 or k else headers
        (part.select(_record(date).alias("value")).write.mode("append").option("lineSep", END)
         .option("maxRecordsPerFile", max(1, records_per_file >> k)).text(path))


def parse_records(data: bytes) -> list[dict]:
    """All records of one archive file as dicts of header fields, with ``payload`` in bytes."""
    out, at = [], 0
    while at < len(data):
        cut = data.index(END.encode(), at)
        lines = data[at:cut].decode("utf-8").split("\r\n")
        record = dict(line.split(": ", 1) for line in lines[1:])
        start = cut + 4
        at = start + int(record["Content-Length"]) + 4
        record["payload"] = data[start:at - 4]
        out.append(record)
    return out


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read archives back and resolve revisits.

    Gives page_id, url, payload_digest (recomputed for responses), payload_bytes
    (of the full payload, also for revisits), record_type and refers_to, and with
    ``payloads`` the full payload as text.
    """
    full = ["payload_bytes", "payload"] if payloads else ["payload_bytes"]
    names = [*_FIELDS.values(), *full]
    numbers = ("page_id", "refers_to", "payload_bytes")
    arrow = pa.schema([(n, pa.int64() if n in numbers else pa.string()) for n in names])

    def parse(batches):
        for batch in batches:
            for data in batch.column(0):
                rows = parse_records(data.as_buffer().to_pybytes())
                new = {name: [r.get(field) for r in rows] for field, name in _FIELDS.items()}
                new["payload_digest"] = [
                    hashlib.sha256(r["payload"]).hexdigest() if r["WARC-Type"] == "response"
                    else r["WARC-Payload-Digest"].removeprefix("sha256:") for r in rows]
                for name in ("page_id", "refers_to"):
                    new[name] = [None if v is None else int(v) for v in new[name]]
                new["payload_bytes"] = [len(r["payload"]) for r in rows]
                if payloads:
                    new["payload"] = [r["payload"].decode("utf-8") for r in rows]
                yield pa.RecordBatch.from_pydict(new, schema=arrow)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(parse, ", ".join(f"{n} {'long' if n in numbers else 'string'}" for n in names))
    if not payloads:
        # Headers are small: written once, they spare two more readings of the archives.
        records = staged(records, "archive-headers")
    responses = records.where("record_type = 'response'")
    originals = (responses.where("page_id is not null")
                 .select(F.col("page_id").alias("refers_to"), "payload_digest", *full)
                 .dropDuplicates(["refers_to", "payload_digest"]))
    revisits = records.where("record_type = 'revisit'").drop(*full).join(originals, ["refers_to", "payload_digest"], "left")
    return responses.unionByName(revisits)
