"""Readers for the input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import schemas

# The annotator whose output the annotation queries read unless told otherwise.
DEFAULT_ANNOTATOR = "tagger-a/3.2"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def read_annotations(spark: SparkSession, data_dir: str, annotator: str | None = DEFAULT_ANNOTATOR) -> DataFrame:
    """Annotation rows, optionally of one annotator (the filter reaches the scan)."""
    df = read_table(spark, data_dir, "tweet_annotations")
    if annotator is not None:
        df = df.filter(F.col("annotator") == F.lit(annotator))
    return df


def distinct_posts(tweets: DataFrame, *columns: str) -> DataFrame:
    """One row per tweet_id.

    Redelivered copies are equal in every column, so any copy stands for the
    post.  The aggregate is partial per partition first, and its output is
    hash-partitioned on ``tweet_id``, which later joins on the same key reuse.
    """
    cols = [c for c in (columns or tweets.columns) if c != "tweet_id"]
    return tweets.groupBy("tweet_id").agg(*[F.first(c, ignorenulls=False).alias(c) for c in cols])
