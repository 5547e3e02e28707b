"""Writing job outputs as tables under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.session import fresh_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def save_and_reload(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new table for this run and return the table as read back.

    Reading the written table cuts the lineage, so a lost executor later
    recomputes from the table, not from the sources.
    """
    path = fresh_dir(spark, name)
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
