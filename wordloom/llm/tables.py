"""Readers and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Some columns of one Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text, which workers read without decoding them."""
    return F.col(column).cast("binary")


def free_name(df: DataFrame, wish: str) -> str:
    """A column name that ``df`` does not use yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish
