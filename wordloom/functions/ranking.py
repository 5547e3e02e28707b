"""Top-k per group that stays bounded when one group is huge.

A plain ``row_number`` window sorts every row of a group in one task.  Here
rows are first spread over ``buckets`` sub-groups by a hash of the ranked
value; each sub-group keeps only its own top k, and the final ranking sorts at
most ``k * buckets`` rows per group.  The result is exact: an overall top-k
row is in the top k of its own sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    spread_col: str,
    buckets: int = 16,
    rank_col: str = "rank",
) -> DataFrame:
    bucket = F.abs(F.xxhash64(F.col(spread_col))) % F.lit(buckets)
    pre_window = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    pre = (
        df.withColumn("_bucket", bucket)
        .withColumn("_pre_rank", F.row_number().over(pre_window))
        .where(F.col("_pre_rank") <= k)
        .drop("_bucket", "_pre_rank")
    )
    final_window = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final_window)).where(F.col(rank_col) <= k)
