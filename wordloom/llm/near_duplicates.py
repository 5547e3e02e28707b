"""Near-duplicate documents through an inverted index on MinHash signatures.

A document's shingle set has a signature of :data:`COORDINATES` values; two sets
agree on a coordinate as often as they overlap.  Documents are posted under their
coordinate-value pairs.  Two documents that agree on at least ``k`` coordinates
share one of their first ``COORDINATES - k + 1`` pairs in any order that is the
same for all, so only those are posted, the rarest first: long lists are skipped
and only count when two documents met elsewhere.  Pairs with enough agreement are
confirmed on their full shingle sets.

Documents with equal sets form one class and are indexed once.  A list gives just
enough links to hold those of its members together that agree, not all their pairs.
The clusters that come of it are then searched exactly, with the full sets of their
members at hand; large clusters are searched in pairs of blocks, so no task holds
more than two blocks however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.components import component_links
from wordloom.llm import words
from wordloom.llm.tables import free_name, text_bytes

COORDINATES = 48
# Members of a list this much alike are not looked at again once one of them led.
ALIKE = 42
# Counters that tell rare from frequent coordinate-value pairs; several pairs share one.
COUNTERS = 1 << 20
_SLICES = 64
# Classes in one block of a cluster.
BLOCK_CLASSES = 1000
# Bits of the filter that picks the documents whose full sets are needed.
FILTER_BITS = 1 << 26

_FACTORS = words.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_agreement(coordinates: int, min_percent: int) -> int:
    """Coordinates that sets of this overlap agree on, less 4.5 standard deviations: about one pair in 100,000 has fewer."""
    share = min_percent / 100
    return max(1, int(coordinates * share - 4.5 * (coordinates * share * (1 - share)) ** 0.5))


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes, first = words.word_hashes(column, words.NOT_SPACE)
    n = max(0, len(hashes) - shingle_words + 1)
    key = hashes[:n]
    for k in range(1, shingle_words):
        key = words.chain(key, hashes[k : k + n])
    for low, high in zip(first[:-1], first[1:], strict=True):
        if high - low >= shingle_words:
            yield np.unique(key[low : high - shingle_words + 1])
        elif high > low:
            whole = hashes[low : low + 1]
            for k in range(low + 1, high):
                whole = words.chain(whole, hashes[k : k + 1])
            yield whole
        else:
            yield hashes[:0]


def class_of(shingles: np.ndarray) -> int:
    """A number for the whole set; equal sets have equal numbers."""
    mixed = words.mix(shingles + np.uint64(len(shingles)))
    both = words.chain(mixed.sum(dtype=np.uint64, keepdims=True), np.bitwise_xor.reduce(mixed, keepdims=True))
    return int(both.view(np.int64)[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the coordinates' hash functions over the set."""
    out = np.full(COORDINATES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(shingles), 2048):
        np.minimum(out, ((shingles[at : at + 2048, None] * _FACTORS) >> np.uint64(32)).min(axis=0).astype(np.uint32), out=out)
    return out


def _describe(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, 1):
            sizes, classes, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                classes.append(class_of(shingles) if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            columns = [batch.column(0), pa.array(sizes, type=pa.int64()), pa.array(classes, type=pa.int64()), pa.array(signatures, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "class", "signature"])

    return run


def _pairs_of(signatures: pa.Array) -> np.ndarray:
    """Coordinate-value pairs as 64-bit numbers, one row per signature."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES)
    return words.mix(values.astype(np.uint64) | (np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        counters += np.bincount((_pairs_of(batch.column(0)) % np.uint64(COUNTERS)).astype(np.int64).ravel(), minlength=COUNTERS)
    slices = [x.astype(np.uint32).tobytes() for x in np.split(counters, _SLICES)]
    yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), type=pa.int32()), pa.array(slices, type=pa.binary())], names=["slice", "counters"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counters in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            own = np.frombuffer(counters, dtype=np.uint32).astype(np.uint64)
            total[part] = np.minimum(total.get(part, np.uint64(0)) + own, np.uint64(np.iinfo(np.uint32).max))
    rows = [pa.array(list(total), type=pa.int32()), pa.array([x.astype(np.uint32).tobytes() for x in total.values()], type=pa.binary())]
    yield pa.RecordBatch.from_arrays(rows, names=["slice", "counters"])


def _frequencies(classes: DataFrame) -> np.ndarray:
    """How often each counter's coordinate-value pairs occur: a table of fixed size."""
    kind = "slice int, counters binary"
    parts = classes.select("signature").mapInArrow(_count, kind).repartition(_SLICES, "slice").mapInArrow(_add_up, kind).collect()
    out = np.zeros((_SLICES, COUNTERS // _SLICES), dtype=np.uint32)
    for part, counters in parts:
        out[part] = np.frombuffer(counters, dtype=np.uint32)
    return out.ravel()


def _post(frequencies, least: int) -> Callable:
    """Each class under its rarest coordinate-value pairs, with one byte of every coordinate."""
    kept = COORDINATES - least + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in batches:
            pairs = _pairs_of(batch.column(1))
            if not len(pairs):
                continue
            order = np.lexsort((pairs, counts[(pairs % np.uint64(COUNTERS)).astype(np.int64)]), axis=1)[:, :kept]
            posted = np.take_along_axis(pairs, order, axis=1).view(np.int64).ravel()
            sketch = pairs.astype(np.uint8)
            owner = np.repeat(np.arange(len(pairs)), kept)
            columns = [pa.array(posted), batch.column(0).take(pa.array(owner)), _binary(sketch[owner])]
            yield pa.RecordBatch.from_arrays(columns, names=["pair", "class", "sketch"])

    return run


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as an Arrow column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _whole_lists(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.Table]:
    """Sorted rows in pieces that never part a list (equal values of the first column)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            key = table.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _hold_together(least: int) -> Callable:
    """In each list, links that join any two members that agree on ``least`` coordinates.

    One member after another leads its list and is linked with all that agree with it,
    once for each group that is not joined yet.  Members much like the leader need not
    lead any more: what agrees with them differs from the leader by little more, so the
    leader asks for that much less agreement and has linked it already.
    """
    enough = max(1, least - (COORDINATES - ALIKE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_lists(batches):
            key, node = table.column(0).to_numpy(), table.column(1).to_numpy()
            sketch = np.frombuffer(b"".join(table.column(2).to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(starts, len(key)))
            number, waiting, group = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes > 1, sizes), np.arange(len(key))
            rows, leader = np.flatnonzero(waiting), np.zeros(len(starts), dtype=np.int64)
            found: list[tuple[np.ndarray, np.ndarray]] = []
            while len(rows):
                first = rows[waiting[rows]][::-1]
                leader[number[first]] = first  # the first of each list is written last and stays
                lead = leader[number[rows]]
                agreeing = (sketch[rows] == sketch[lead]).sum(axis=1)
                waiting[rows[agreeing >= ALIKE]] = False
                new = (agreeing >= enough) & (group[rows] != group[lead])
                joined, at = np.unique(group[rows[new]], return_index=True)
                found.append((joined, lead[new][at]))
                becomes = np.arange(len(key))
                becomes[joined] = group[lead[new][at]]
                group[rows] = becomes[group[rows]]
                unfinished = np.zeros(len(starts), dtype=bool)
                unfinished[number[rows[waiting[rows]]]] = True
                rows = rows[unfinished[number[rows]]]
            if found:
                member, lead = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(node[member]), pa.array(node[lead])], names=["src", "dst"])

    return run


def exact_links(sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which overlap by ``min_percent``, directly or through others.

    One set after another is marked and compared with all sets at once.
    """
    lengths = np.array([len(x) for x in sets])
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.cumsum(lengths) - lengths
    marked, group, links = np.zeros(place.max() + 1, dtype=np.int32), np.arange(len(sets)), []
    for k, (at, length) in enumerate(zip(offsets, lengths, strict=True)):
        own = place[at : at + length]
        marked[own] = 1
        both = np.add.reduceat(marked[place], offsets)
        marked[own] = 0
        for other in np.flatnonzero((100 * both >= min_percent * (lengths + length - both)) & (group != group[k])):
            if group[other] != group[k]:
                links.append((k, int(other)))
                group[group == group[other]] = group[k]
        if (group == group[0]).all():
            break
    return links


def _search_clusters(min_percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_lists(batches, rows=2000):
            key, node, shingles = table.column(0).to_numpy(), table.column(1).to_numpy(), table.column(2).to_pylist()
            starts, links = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])), []
            for low, high in zip(starts, np.append(starts[1:], len(key)), strict=True):
                if high - low > 1:
                    links += [(node[low + a], node[low + b]) for a, b in exact_links([np.frombuffer(x, dtype=np.uint64) for x in shingles[low:high]], min_percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], type=pa.int64()) for k in (0, 1)], names=["src", "dst"])

    return run


def _full_sets(shingle_words: int, wanted) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in words.small_batches(batches, 0):
            rows = [(class_of(s), s) for s in shingle_sets(batch.column(0), shingle_words) if len(s)]
            rows = [(c, s.tobytes()) for c, s in rows if bits[c % FILTER_BITS >> 3] >> (c & 7) & 1]
            columns = [pa.array([r[k] for r in rows], type=t) for k, t in enumerate((pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["class", "shingles"])

    return run


def _full_set_table(texts: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``class, shingles`` of the given classes (and a few more), read from the texts again."""
    bit = F.pmod("class", F.lit(FILTER_BITS)) + 1
    rows = nodes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    wanted = bytearray(FILTER_BITS // 8)
    for part, bits in rows:
        wanted[(part - 1) * len(bits) : part * len(bits)] = bits
    wanted = texts.sparkSession.sparkContext.broadcast(bytes(wanted))
    sets = texts.select(text_bytes()).mapInArrow(_full_sets(shingle_words, wanted), "class bigint, shingles binary")
    return sets.groupBy("class").agg(F.first("shingles").alias("shingles"))


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` and ``text``.  Two documents are linked when their
    sets of ``shingle_words``-word shingles (A-Z lower-cased) share at least
    ``min_percent`` of their union.  ``component_id`` is the smallest ``doc_id``
    that links lead to, and ``kept`` marks the document that has it.  Null texts
    and texts without words have no shingles, link with nothing and are kept.
    Repeated rows of one document share its result.  A document without id is
    kept only where nothing it links to has an id.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"))
    rows = texts.select("doc_id", text_bytes()).mapInArrow(_describe(shingle_words), "doc_id bigint, n_shingles bigint, class bigint, signature binary").checkpoint()
    classes = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least_id"), F.first("signature").alias("signature")).checkpoint()
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(classes))
    least = least_agreement(COORDINATES, min_percent)
    posted = classes.select("class", "signature").mapInArrow(_post(frequencies, least), "pair bigint, class bigint, sketch binary")
    met = posted.repartition("pair").sortWithinPartitions("pair", "class").mapInArrow(_hold_together(least), "src bigint, dst bigint")
    met = component_links(met)
    clusters = met.select("node", "component").union(met.select("component", "component").distinct()).toDF("node", "cluster")
    sizes = clusters.groupBy(F.col("cluster").alias("of")).agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    clusters = clusters.join(sizes, F.col("cluster") == F.col("of")).select("node", "cluster", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    clusters = clusters.select("node", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("part")).checkpoint()
    sets = _full_set_table(texts, clusters.select(F.col("node").alias("class")), shingle_words)
    parts = clusters.join(sets, F.col("node") == F.col("class")).select("part", "node", "shingles")
    links = parts.repartition("part").sortWithinPartitions("part", "node").mapInArrow(_search_clusters(min_percent), "src bigint, dst bigint")
    joined = component_links(links)
    labelled = classes.select("class", "least_id").join(joined, F.col("class") == F.col("node"), "left").select("class", "least_id", F.coalesce("component", "class").alias("component"))
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labelled = labelled.join(least, "component").select(F.col("class").alias("of"), "component_id")
    out = rows.join(labelled, F.col("class") == F.col("of"), "left")
    component_id = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, without all but one of each group of near-duplicates.

    The document with the smallest ``doc_id`` of a group stays, once if its row is
    repeated.  Rows without an id cannot be told apart and stay.
    """
    found = find_near_duplicates(docs, shingle_words, min_percent).where("doc_id is not null")
    found = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("kept").alias("kept")).checkpoint()
    key, dropped = F.col("doc_id").cast("bigint"), free_name(docs, "dropped_id")
    once = docs.join(found.where("not kept or rows > 1").select(F.col("doc_id").alias(dropped)), key == F.col(dropped), "left_anti")
    repeated = found.where("kept and rows > 1").select(F.col("doc_id").alias(dropped))
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, key == F.col(dropped), "left_semi").dropDuplicates(["doc_id", "text"]))
