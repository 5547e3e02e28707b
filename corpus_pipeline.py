"""From raw documents to training shards.

Each stage takes the session, the documents that the stage before it left, and the
folder with the other tables.  ``run`` writes every stage's result to the shared work
folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.llm import curriculum, near_duplicates, perplexity, sharding, suffix_match
from wordloom.llm.tables import read
from wordloom.session import fresh_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of trusted texts finds too unlikely for their language."""
    return perplexity.keep_good_texts(docs, read(spark, data_dir, "labels", "doc_id", "quality", "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return suffix_match.remove_contaminated(docs, read(spark, data_dir, "benchmark", "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in the order of the curriculum."""
    return curriculum.mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal into 16 shards of equal size, each in the order of the curriculum but for a local shuffle."""
    return sharding.shuffle_into_shards(docs, 16, stretch=sharding.stored_stretches(docs))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("source mix", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
