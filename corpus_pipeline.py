"""Turn raw documents into a clean, mixed and sharded training corpus.

``STAGES`` lists the steps.  Each takes (spark, docs, folder) and returns the
documents that go on; ``run`` writes every step's result to the shared work
folder and hands it to the next.  Steps find labels and benchmark items in
``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratehouse.llm.decontaminate import find_passages
from ratehouse.llm.frames import column, staged
from ratehouse.llm.mixing import mix_sources
from ratehouse.llm.near_text import drop_near_duplicates
from ratehouse.llm.quality import classify_quality
from ratehouse.llm.sharding import shard_rows
from ratehouse.sources.tables import table_path

SHARDS = 40


def _same_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*map(column, docs.columns))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = classify_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return _same_columns(judged.where("predicted = 1"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return _same_columns(drop_near_duplicates(docs), docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_passages(docs, spark.read.parquet(table_path(folder, "benchmark")), slop=0)
    return _same_columns(found.where("not contaminated"), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources so that no source dominates; none is lost."""
    return _same_columns(mix_sources(docs, max_repeats=2.0), docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all documents into shards of equal size; adds ``shard`` and ``slot``."""
    return shard_rows(docs, SHARDS, keys=("doc_id", "text"))


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The finished corpus of the documents in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
