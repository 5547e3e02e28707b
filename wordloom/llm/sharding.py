"""A random shuffle into shards whose sizes are exact.

How many rows each part of the input sends to each shard is drawn first: the table
of counts that a uniformly random order would give (every entry hypergeometric given
those before it).  Rows then take a random place in their part, which names their
shard and their block in it, move there, and are permuted again.  Shard sizes differ
by one at most.

Without an order, parts are random sets of rows and spread over all blocks of a shard,
so every order of the corpus is equally likely.  A corpus whose order matters is cut
into consecutive stretches instead: every shard takes its share of each stretch, one
stretch after the other, and only the rows within a stretch are shuffled.
"""

from __future__ import annotations

import math
import random

from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from wordloom.llm.tables import free_name

# Rows that one task permutes; larger inputs have more parts, not larger ones.
ROWS_PER_PART = 20_000


def hypergeometric(good: int, bad: int, taken: int, draw: random.Random) -> int:
    """Number of good ones among ``taken`` of ``good + bad``, by inversion from the most likely number outwards."""
    low, high = max(0, taken - bad), min(taken, good)
    if low == high:
        return low
    mode = min(high, max(low, (taken + 1) * (good + 1) // (good + bad + 2)))

    def choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    left = draw.random()
    chance = math.exp(choose(good, mode) + choose(bad, taken - mode) - choose(good + bad, taken))
    down, up, below, above = mode, mode, chance, chance
    left -= chance
    while left > 0 and (down > low or up < high):
        if up < high:
            above *= (good - up) * (taken - up) / ((up + 1) * (bad - taken + up + 1))
            up += 1
            left -= above
            if left <= 0:
                return up
        if down > low:
            below *= down * (bad - taken + down) / ((good - down + 1) * (taken - down + 1))
            down -= 1
            left -= below
            if left <= 0:
                return down
    return mode


def count_table(parts: list[int], blocks: list[int], seed: int) -> list[list[int]]:
    """How many rows each part sends to each block; rows and columns add up to the given sizes."""
    draw, room, table = random.Random(seed), list(blocks), []
    for size in parts:
        rest, row = sum(room), []
        for k, free in enumerate(room):
            rest -= free
            n = hypergeometric(free, rest, size, draw)
            row.append(n)
            room[k] -= n
            size -= n
        table.append(row)
    return table


def spread_evenly(counts: list[int], offsets: list[int], blocks: int) -> list[int]:
    """Sizes of blocks that take turns in receiving each count, starting at its offset."""
    steps, everywhere = [0] * (blocks + 1), 0
    for count, first in zip(counts, offsets, strict=True):
        rounds, rest = divmod(count, blocks)
        everywhere += rounds
        for low, high in ((first, min(first + rest, blocks)), (0, max(first + rest - blocks, 0))):
            steps[low] += 1
            steps[high] -= 1
    return [everywhere + more for more in accumulate(steps[:-1])]


def stored_stretches(docs: DataFrame, rows: int = ROWS_PER_PART) -> Column | None:
    """Names stretches of up to ``rows`` rows in the order in which Spark wrote the table.

    None if ``docs`` doesn't come straight from Parquet files, as its rows have no order then.
    """
    try:
        file = docs.metadataColumn("_metadata")
        task = F.coalesce(F.regexp_extract(file.file_name, r"^part-(\d{1,18})", 1).try_cast("bigint"), F.lit(-1))
        stretch = F.struct(task.alias("task"), file.file_path.alias("file"), F.floor(file.row_index / rows).alias("stretch"))
        docs.select(stretch)
    except AnalysisException:
        return None
    return stretch


def shuffle_into_shards(docs: DataFrame, n_shards: int = 16, seed: int = 17, payload: Column | None = None, stretch: Column | None = None) -> DataFrame:
    """Every row's ``shard`` (from 0) and gapless ``slot`` in it, after ``payload`` (default: all columns).

    With ``stretch``, whose values name consecutive stretches of the input in sort
    order, slots follow the stretches.  Rows may hold nulls anywhere.  Equal rows are
    numbered, so that copies part like any other rows.  The same input and seed give
    the same shards.  With fewer rows than shards some shards stay empty.  Where the
    payload has a column ``shard`` or ``slot``, the new one takes underscores in front.
    """
    spark = docs.sparkSession
    # Maps have no hash; rows that differ in nothing else are told apart by nothing.
    columns = [F.col(f"`{f.name.replace('`', '``')}`") for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    draw = F.xxhash64(F.lit(seed), *columns)
    total = docs.count()
    part = stretch if stretch is not None else F.pmod(draw, F.lit(max(1, -(-total // ROWS_PER_PART))))
    rows = docs.select((payload if payload is not None else F.struct("*")).alias("payload"), draw.alias("draw"), part.alias("part"))
    found = docs.select(part.alias("part")).groupBy("part").count()
    sizes = sorted(found.collect())

    shard_sizes = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    table, dice = count_table([size for _, size in sizes], shard_sizes, seed), random.Random(seed + 1)
    blocks = max(1, -(-shard_sizes[0] // ROWS_PER_PART))
    offsets = [dice.randrange(blocks) for _ in sizes]
    ranges = []
    for shard in range(n_shards):
        sent = [row[shard] for row in table]
        filled = sent if stretch is not None else spread_evenly(sent, offsets, blocks)
        ranges += [(shard, block, end - size) for block, (size, end) in enumerate(zip(filled, accumulate(filled), strict=True)) if size]
    numbers = StructType([StructField("of_part", found.schema["part"].dataType), StructField("number", LongType()), StructField("offset", LongType()), StructField("upto", ArrayType(LongType()))])
    counts = spark.createDataFrame([(of, k, offsets[k], [0, *accumulate(table[k])]) for k, (of, _) in enumerate(sizes)], numbers)
    starts = spark.createDataFrame(ranges, "of_shard int, of_block bigint, start bigint")

    alike = Window.partitionBy("part").orderBy("draw")
    in_part = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed + 1), "draw", "copy"), "draw", "copy")
    in_block = Window.partitionBy("shard", "block").orderBy(F.xxhash64(F.lit(seed + 2), "draw", "copy", "number"), "draw", "copy", "number")
    block = F.col("number") if stretch is not None else F.pmod(F.col("place") - F.get("upto", F.col("shard")) + F.col("offset"), F.lit(blocks))
    dealt = (
        rows.withColumn("copy", F.row_number().over(alike) - F.rank().over(alike))
        .withColumn("place", F.row_number().over(in_part) - 1)
        .join(counts, F.col("part") == F.col("of_part"))
        .withColumn("shard", F.size(F.filter("upto", lambda n: n <= F.col("place"))) - 1)
        .select("payload", "draw", "copy", "number", "shard", block.cast("bigint").alias("block"))
        .withColumn("place", F.row_number().over(in_block) - 1)
        .join(starts, (F.col("shard") == F.col("of_shard")) & (F.col("block") == F.col("of_block")))
    )
    taken = rows.select("payload.*")
    return dealt.select("payload.*", F.col("shard").alias(free_name(taken, "shard")), (F.col("start") + F.col("place")).alias(free_name(taken, "slot")))
