"""A dataset manifest: one hash over a whole table, with a proof for each of its rows.

Rows are the leaves of one binary hash tree for each group; the roots of the groups are the
leaves of a last one, whose root stands for the table.  Whoever holds that root can check a
single row with the hashes beside its path.

A tree is built in aligned blocks of 2 ** :data:`LEVELS` nodes.  A block keeps each of its levels
as one string of hexadecimal hashes: substrings of two hashes give the level above, and the
substrings that flank a node are its siblings.  The roots of all blocks are the nodes of the
next round, so no task sees more than one block at a time, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 8
_DIGITS = 64

_SIBLINGS = "array<struct<left:string,right:string>>"


def _levels_sql() -> str:
    """A block's levels, from its nodes up to its root: each pair of hashes, or a last single one, becomes their hash."""
    below, pair = "element_at(built, -1)", 2 * _DIGITS
    return f"""
    aggregate(slice(sequence(1, {LEVELS}), 1, levels), array(array_join(transform(nodes, n -> n.hash), '')), (built, level) ->
      concat(built, array(array_join(transform(sequence(0, (char_length({below}) - 1) div {pair}),
        k -> sha2(cast(substring({below}, cast(k * {pair} + 1 as int), {pair}) as binary), 256)), ''))))
    """


def _nodes_sql() -> str:
    """A block's nodes with the hashes beside their paths: those flanking their ancestors here, then those ``above`` the block."""

    def flank(offset: int, bit: int) -> str:
        ancestor = f"shiftright(cast(n.place % {1 << LEVELS} as int), level)"
        return f"if({ancestor} % 2 = {bit}, substring(hashes[level], ({ancestor} + {offset}) * {_DIGITS} + 1, {_DIGITS}), '')"

    return f"""
    transform(nodes, n -> named_struct('place', n.place, 'row', n.row, 'beside', concat(
      transform(slice(sequence(0, {LEVELS - 1}), 1, levels), level -> named_struct('left', {flank(-1, 1)}, 'right', {flank(1, 0)})), above)))
    """


def record_hash(*fields: Column) -> Column:
    """Lower-case SHA-256 of a record: each field as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""

    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)).cast("binary"), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings, from the lowest level up, lead to."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right).cast("binary"), 256))


def _placed(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` (``tree, rank, hash, row``) with their ``place`` in their tree and its ``size``; and the largest size.

    Ranges of rows are counted first, so a tree of any size is numbered by many tasks.
    """
    dealt = rows.repartitionByRange("tree", "rank", "hash").withColumn("part", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min(F.struct("rank", "hash")).alias("first"))
    tree = Window.partitionBy("tree")
    starts = counts.select("tree", "part", (F.sum("n").over(tree.orderBy("first")) - F.col("n")).alias("start"), F.sum("n").over(tree).alias("size")).checkpoint()
    place = F.col("start") + F.row_number().over(Window.partitionBy("tree", "part").orderBy("rank", "hash")) - 1
    placed = dealt.join(starts, ["tree", "part"]).select("tree", "size", place.alias("place"), "hash", "row")
    return placed, starts.agg(F.max("size")).first()[0] or 0


def _blocks(nodes: DataFrame, below: int) -> DataFrame:
    """Aligned blocks of a level with all ``hashes`` that stand over it within the block; ``below`` levels were built before."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "hash", "row")), lambda a, b: F.signum(a.place - b.place).cast("int"))
    height = F.when(F.col("size") > 1, F.char_length(F.bin(F.col("size") - 1))).otherwise(0)
    blocks = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block")).agg(in_order.alias("nodes"), F.first("size").alias("size"))
    blocks = blocks.withColumn("levels", F.least(F.lit(LEVELS), F.greatest(F.lit(0), height - below)))
    return blocks.withColumn("hashes", F.expr(_levels_sql()))


def _proven(rows: DataFrame, top: bool) -> DataFrame:
    """``tree, row, beside, subroot, root`` for each of ``rows`` (``tree, rank, hash, row``)."""
    nodes, largest = _placed(rows)
    rounds = [nodes]
    while largest > 1 << LEVELS * len(rounds):
        blocks = _blocks(rounds[-1].withColumn("row", F.lit(None)), LEVELS * (len(rounds) - 1))
        rounds.append(blocks.select("tree", "size", F.col("block").alias("place"), F.element_at("hashes", -1).alias("hash"), F.lit(None).alias("row")).checkpoint())
    roots = _blocks(rounds[-1].withColumn("row", F.lit(None)), LEVELS * (len(rounds) - 1)).select("tree", F.element_at("hashes", -1).alias("subroot"))
    if top:
        above = roots.select("tree", F.lit(0).cast("bigint").alias("block"), F.array().cast(_SIBLINGS).alias("above"), "subroot", F.col("subroot").alias("root"))
    else:
        groups = _proven(roots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), F.col("subroot").alias("hash"), F.struct("tree", "subroot").alias("row")), top=True)
        above = groups.select("row.tree", F.lit(0).cast("bigint").alias("block"), F.col("beside").alias("above"), "row.subroot", "root")
    for done in range(len(rounds) - 1, -1, -1):
        joined = _blocks(rounds[done], LEVELS * done).join(above, ["tree", "block"])
        found = joined.select("tree", "subroot", "root", F.explode(F.expr(_nodes_sql())).alias("n"))
        above = found.select("tree", F.col("n.place").alias("block"), F.col("n.beside").alias("above"), "subroot", "root", "n.row")
    return above.select("tree", "row", F.col("above").alias("beside"), "subroot", "root")


def add_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``siblings``, ``subroot`` and ``root``; columns already called so are replaced.

    ``leaf`` holds each row's hash, as of :func:`record_hash`.  The rows of a ``group``
    stand by ``order``, nulls first, and equal ones by their hashes; repeated rows are
    leaves of their own.  Groups stand by the bytes of their names, a missing one first.
    A group of one row has its leaf as ``subroot``.  ``siblings`` are the hashes to the
    left and right of the path from the leaf to ``root``, an empty string where none is.
    An empty table has no root and gives no rows.
    """
    # One mark before each name keeps null apart, first, and lets plain equality join it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    found = _proven(rows.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("hash"), F.struct("*").alias("row")), top=False)
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("siblings", "subroot", "root")]
    return found.select(*kept, F.col("beside").alias("siblings"), "subroot", "root")
