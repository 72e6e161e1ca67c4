"""Exact copies of texts, found by progressive refinement.

Texts are grouped by length, then by a hash of their first letters, and only
those that still share a group are hashed in full.  What the last step has to
read is handed to the scan as a bitmap of fixed size: a text whose bit is not set
has no copy.  A bit set by chance costs one more hash and changes nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.joins import broadcast_if_small
from ratehouse.llm.frames import column, staged, without

ADDED = ("keep_id", "group_size", "kept")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _bitmap(numbers: DataFrame) -> DataFrame:
    """The set of the 1-based ``number``s as rows of 4 KB: ``bucket``, ``bits``."""
    return numbers.groupBy(F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))


def _is_set(bits: Column, number: Column) -> Column:
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                prefix: int = 64, bitmap_bits: int = 1 << 27) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are copies if they are equal once A to Z are in lower case; a null text
    counts as empty.  ``keep_id`` is the largest ``doc_id`` among the copies and
    ``kept`` marks the row that bears it; a null id is smaller than any other.
    Rows that repeat that id with the same text are all marked, and
    ``drop_copies`` leaves one of them.

    ``prefix`` counts the first letters that the second step compares and
    ``bitmap_bits`` the bits that tell the last step which texts to read
    (an eighth of that in bytes goes to every executor); neither changes the result.
    """
    whole = F.coalesce(column(text), F.lit(""))
    head = F.xxhash64(F.octet_length(whole), lower_ascii(F.substring(whole, 1, prefix)))
    heads = staged(docs.select(F.octet_length(whole).alias("length"), head.alias("head")), "copy-heads")
    lengths = heads.groupBy("length").agg(F.count("*").alias("n")).where("n > 1").select("length")
    repeated = (heads.join(broadcast_if_small(staged(lengths, "copy-lengths")), "length", "leftsemi")
                .groupBy("head").agg(F.count("*").alias("n")).where("n > 1"))
    number = lambda of: F.pmod(of, F.lit(bitmap_bits)) + 1
    bits = staged(_bitmap(repeated.select(number(F.col("head")).alias("number"))), "copy-bitmap")

    rows = without(docs, ADDED).withColumns({"__number": number(head), "__whole": whole})
    probed = (rows.join(F.broadcast(bits), F.bitmap_bucket_number("__number") == bits["bucket"], "left")
              .withColumn("__digest", F.when(_is_set(F.col("bits"), F.col("__number")), F.sha2(lower_ascii(F.col("__whole")).cast("binary"), 256))
                          # A text without copies keeps its own number, so that such rows spread in a join.
                          .otherwise(F.col("__number").cast("string")))
              .drop("bucket", "bits", "__number", "__whole"))
    groups = (probed.where(F.length("__digest") == 64).groupBy("__digest")
              .agg(F.max(column(doc_id)).alias("__most"), F.count("*").alias("__n")).where("__n > 1"))
    found = probed.join(broadcast_if_small(staged(groups, "copy-groups")), "__digest", "left")
    keep = F.when(F.col("__n").isNull(), column(doc_id)).otherwise(F.col("__most"))
    return found.select(*map(column, rows.columns[:-2]), keep.alias("keep_id"), F.coalesce("__n", F.lit(1)).alias("group_size"),
                        column(doc_id).eqNullSafe(keep).alias("kept"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id."""
    marked = mark_copies(docs, doc_id, text).where("kept")
    several = (marked.where("group_size > 1").withColumn("__digest", F.sha2(lower_ascii(F.coalesce(column(text), F.lit(""))).cast("binary"), 256))
               .dropDuplicates(["__digest"]).drop("__digest"))
    return marked.where("group_size = 1").unionByName(several).drop(*ADDED)
