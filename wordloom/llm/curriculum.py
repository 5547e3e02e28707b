"""Mixing sources by a curriculum whose weights change over the training run.

Every source has a weight schedule: straight lines between knots over training
time 0 to 1.  The integral of the schedule is the source's share of all words.
Its documents, laid end to end in a fixed random order and repeated as needed,
meet the demand that the schedule builds up; inverting that demand gives each
copy its training time, and the mix is sorted by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Weights that sources take in turn, and how much each changes from start to end:
# the heavy source leads early, the light one late.
WEIGHTS = ((5.0, -0.5), (2.0, 0.0), (1.0, 0.5))
MAX_REPEATS = 3
# Parts that each source's running total is computed in.
PARTS = 1024


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def default_schedule(sources: DataFrame) -> DataFrame:
    """``source, time, weight`` for sources in code point order, null last, by :data:`WEIGHTS` in turn."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(WEIGHTS)
    knots = F.array(*[F.array(*[F.struct(F.lit(t).alias("time"), F.lit(w * (1 + c * (2 * t - 1))).alias("weight")) for t in (0.0, 1.0)]) for w, c in WEIGHTS])
    turned = sources.select("source", turn.alias("turn"))
    return turned.select("source", F.explode(F.element_at(knots, (F.col("turn") + 1).cast("int"))).alias("knot")).select("source", "knot.*")


def source_targets(sources: DataFrame, schedule: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's ``target`` in words and the ``segments`` of its schedule.

    ``sources`` has ``source, source_size``.  Targets share all words by the
    schedules' integrals; none exceeds ``max_repeats`` times its source, and the
    excess goes to the others by weight.
    """
    by_time = Window.partitionBy("source").orderBy("time")
    segments = (
        schedule.select("source", "time", "weight", F.lead("time").over(by_time).alias("end"), F.lead("weight").over(by_time).alias("end_weight"))
        .where("end > time")
        .withColumn("area", (F.col("end") - F.col("time")) * (F.col("weight") + F.col("end_weight")) / 2)
        .withColumn("before", F.sum("area").over(by_time) - F.col("area"))
        .groupBy(F.col("source").alias("of"))
        .agg(F.sum("area").alias("share"), F.sort_array(F.collect_list(F.struct("time", "end", "weight", "end_weight", "area", "before"))).alias("segments"))
        .where("share > 0")
    )
    # Sources sorted by how soon they run out.  The level at which the rest share what
    # is left rises while sources run out and falls afterwards, so its peak is the answer.
    full = F.col("source_size") * max_repeats
    by_level = Window.orderBy(full / F.col("share"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum(full).over(by_level) - full)
    weight_left = F.sum("share").over(everything) - (F.sum("share").over(by_level) - F.col("share"))
    return (
        sources.join(segments, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("level", F.when(weight_left > 1e-9 * F.sum("share").over(everything), left / weight_left))
        .withColumn("target", F.least(full.cast("double"), F.max("level").over(everything) * F.col("share")))
        .select("source", "source_size", "share", "segments", "target")
    )


def _time_of(demand: Column) -> Column:
    """Training time at which a source's schedule has built up ``demand`` (as weight times time)."""
    here = F.element_at(F.filter("segments", lambda s: (s.before <= demand)), -1)
    area = F.least(demand - here.before, here.area)
    slope = (here.end_weight - here.weight) / (here.end - here.time)
    return here.time + 2 * area / F.greatest(here.weight + F.sqrt(F.greatest(here.weight * here.weight + 2 * slope * area, F.lit(0.0))), F.lit(1e-12))


def schedule_documents(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = MAX_REPEATS, payload: Column | None = None) -> DataFrame:
    """Every document with the number of copies the mix takes and their training times.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns ``doc_id, size,
    source_size, target, copies, times`` and, if given, ``payload`` (carried
    along).  ``schedule`` has ``source, time, weight``; sources it leaves out or
    gives no weight are not taken.  A copy is taken when its middle lies within
    the target, so a source misses it by half a document at most.  Null texts
    have size 0.  Repeated rows count each on its own.  The order of documents
    depends on their content alone, so reruns agree.
    """
    rows = docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), word_count("text").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"), *([payload.alias("payload")] if payload is not None else []),
    )
    part = F.pmod("draw", F.lit(PARTS))
    sums = docs.select(F.col("source").cast("string").alias("source"), word_count("text").alias("size"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS)).alias("part"))
    sums = sums.groupBy("source", "part").agg(F.sum("size").alias("part_size")).checkpoint()
    sources = sums.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(sources, schedule if schedule is not None else default_schedule(sources), max_repeats)
    by_part = Window.partitionBy("source").orderBy("part")
    starts = sums.select(F.col("source").alias("of"), F.col("part").alias("of_part"), (F.sum("part_size").over(by_part) - F.col("part_size")).alias("part_start"))
    starts = starts.join(targets.withColumnRenamed("source", "target_of"), F.col("of").eqNullSafe(F.col("target_of")), "left").drop("target_of")
    starts = starts.checkpoint()
    in_part = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("part", part).withColumn("upto", F.sum("size").over(in_part))
    placed = placed.join(F.broadcast(starts), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")), "left")
    middle = F.col("part_start") + F.col("upto") - F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.greatest(F.ceil((F.col("target") - middle) / F.col("source_size")), F.lit(0))).otherwise(0)
    placed = placed.withColumn("middle", middle).withColumn("copies", F.coalesce(F.least(copies, F.lit(max_repeats)), F.lit(0)).cast("int"))
    passes = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    times = F.transform(passes, lambda k: _time_of((k * F.col("source_size") + F.col("middle")) / F.col("target") * F.col("share")))
    kept = ["doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"), "copies", times.alias("times")]
    return placed.select(*kept, *(["payload"] if payload is not None else []))


def mix(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: all columns of ``docs``, one row per copy taken, sorted by training time."""
    placed = schedule_documents(docs, schedule, max_repeats, payload=F.struct("*"))
    return placed.select("payload", F.explode("times").alias("time")).orderBy("time").select("payload.*")


def place_documents(docs: DataFrame, schedule: DataFrame | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Mix the corpus and tell where in it each document went.

    Returns ``doc_id, size, source_size, target, taken, times, places``: one row per row
    of ``docs``, with the words that the mix has of it and, for each of its copies, the
    training time and the place among all copies, from 0.  Documents that the mix leaves
    out have no places.  The content of documents orders copies of one training time.
    """
    # Saved, so that numbers given to rows and to stretches of the mix stay as they are.
    planned = schedule_documents(docs, schedule, max_repeats, payload=F.xxhash64("doc_id", "text")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    mixed = planned.select("row", "size", "payload", F.explode("times").alias("time")).orderBy("time", "payload", "row")
    mixed = mixed.select("*", F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("number")).checkpoint()
    lengths = mixed.groupBy("stretch").agg(F.count("*").alias("copies"), F.min("number").alias("first"))
    before = F.sum("copies").over(Window.orderBy("stretch")) - F.col("copies")
    starts = lengths.select("stretch", (before - F.col("first")).alias("shift"))
    copies = mixed.join(F.broadcast(starts), "stretch").groupBy("row").agg(
        F.sum("size").alias("taken"), F.sort_array(F.collect_list(F.struct("time", (F.col("number") + F.col("shift")).alias("place")))).alias("copies")
    )
    none = F.array().cast("array<struct<time:double,place:bigint>>")
    placed = planned.drop("copies").join(copies, "row", "left").withColumn("copies", F.coalesce("copies", none))
    return placed.select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        F.col("copies.time").alias("times"), F.col("copies.place").alias("places"),
    )
