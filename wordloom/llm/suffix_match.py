"""Benchmark decontamination with suffix arrays over the training texts.

Each task indexes its texts in shards: a suffix array over their words.  Every
window of every benchmark item is then binary-searched in the shard, word by
word, and each place that holds it is followed to the end of the match.  Words that
no item has cannot match, so suffixes that begin with one are left out of the
index.  The benchmark is searched in blocks of bounded size, each sent to all
tasks; what a text has matched so far travels with it from block to block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words
from wordloom.llm.tables import free_name, text_bytes

WINDOW = 10
# Words of training text in one suffix array, and of benchmark text in one block.
SHARD_WORDS = 1 << 20
BLOCK_WORDS = 1 << 22


@dataclass
class Block:
    """Benchmark items as one sequence of word numbers, with a 0 after each item."""

    vocabulary: np.ndarray
    codes: np.ndarray
    item: np.ndarray
    window: np.ndarray  # words that a match from this position must have; 0 where no window starts
    ids: list[str | None]


def make_block(ids: list[str | None], texts: list[bytes | None], window: int = WINDOW) -> Block:
    hashes, first = words.word_hashes(pa.array(texts, type=pa.binary()), words.ALPHANUMERIC)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    lengths = np.diff(first)
    item = np.repeat(np.arange(len(ids)), lengths)
    at = np.arange(len(hashes)) + item
    total = len(hashes) + len(ids) + 1
    sequence, owner, needed = np.zeros(total, dtype=np.int64), np.zeros(total, dtype=np.int64), np.zeros(total, dtype=np.int64)
    sequence[at], owner[at] = codes + 1, item
    size = np.minimum(lengths, window)[item]
    offset = np.arange(len(hashes)) - first[item]
    needed[at] = np.where(offset + size <= lengths[item], size, 0)
    return Block(vocabulary, sequence, owner, needed, ids)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the nonzero words of ``text``, sorted by the ``depth`` words from there on.

    Words are packed into one key as far as they fit; ties are then resolved by
    doubling, only among suffixes that still tie.
    """
    bits = max(1, int(text.max(initial=1)).bit_length())
    packed = 62 // bits
    padded = np.concatenate([text, np.zeros(packed, dtype=np.int64)])
    order = np.flatnonzero(text)
    key = np.zeros(len(order), dtype=np.int64)
    for k in range(packed):
        key = (key << bits) | padded[order + k]
    by = np.argsort(key)
    order, key = order[by], key[by]
    changed = np.ones(len(order), dtype=bool)
    changed[1:] = key[1:] != key[:-1]
    group = np.maximum.accumulate(np.where(changed, np.arange(len(order)), 0))
    rank = np.zeros(len(text) + 1, dtype=np.int64)
    rank[order] = group + 1
    done = packed
    while done < depth:
        tied = ~changed
        tied[:-1] |= ~changed[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        position = order[at]
        key = group[at] * (len(text) + 2) + rank[np.minimum(position + done, len(text))]
        by = np.argsort(key)
        order[at], key = position[by], key[by]
        new = np.ones(len(at), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        changed[at] = new
        group[at] = np.maximum.accumulate(np.where(new, at, 0))
        rank[order[at]] = group[at] + 1
        done *= 2
    return order


def _bound(text: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, word: np.ndarray, after: bool) -> np.ndarray:
    """First place in each range [low, high) whose word at ``depth`` is not below (``after``: is above) ``word``."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = low < high
        if not open_.any():
            return low
        middle = (low + high) >> 1
        found = text[order[np.minimum(middle, len(order) - 1)] + depth]
        right = open_ & ((found <= word) if after else (found < word))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)


def window_matches(text: np.ndarray, order: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The benchmark positions whose windows occur, and the ranges of ``order`` that hold them."""
    query = np.flatnonzero(block.window)
    low, high = np.zeros(len(query), dtype=np.int64), np.full(len(query), len(order), dtype=np.int64)
    found = [(query[:0], low[:0], high[:0])]
    depth = 0
    while len(query):
        word = block.codes[query + depth]
        low = _bound(text, order, depth, low, high, word, after=False)
        high = _bound(text, order, depth, low, high, word, after=True)
        depth += 1
        alive = low < high
        full = alive & (block.window[query] == depth)
        found.append((query[full], low[full], high[full]))
        query, low, high = (x[alive & ~full] for x in (query, low, high))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of all ranges [low, high), and the number of each one's range."""
    size = high - low
    owner = np.repeat(np.arange(len(low)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[owner], owner


def match_shard(hashes: np.ndarray, first: np.ndarray, cover: np.ndarray, block: Block) -> list[tuple[set[int], int, int | None, int | None]]:
    """Search one block in the texts of one shard.

    ``cover`` marks the words that windows have hit and is updated.  Returns for
    each text the items whose windows it holds, the length of its longest match,
    that match's item and the word at which it starts.
    """
    lengths = np.diff(first)
    out: list[tuple[set[int], int, int | None, int | None]] = [(set(), 0, None, None) for _ in lengths]
    if not len(hashes) or not len(block.vocabulary):
        return out
    code = np.searchsorted(block.vocabulary, hashes)
    code = np.where(block.vocabulary[np.minimum(code, len(block.vocabulary) - 1)] == hashes, code + 1, 0)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    longest_item = int(np.diff(np.flatnonzero(block.codes == 0), prepend=-1).max())
    text = np.zeros(len(hashes) + len(lengths) + longest_item + 1, dtype=np.int64)
    text[np.arange(len(hashes)) + doc] = code
    order = suffix_array(text, longest_item)
    query, low, high = window_matches(text, order, block)
    if not len(query):
        return out
    text_first = first[:-1] + np.arange(len(lengths))
    place, owner = _spread(low, high)
    start, at = order[place], query[owner]
    in_doc = np.searchsorted(text_first, start, side="right") - 1
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, start - in_doc, 1)
    np.add.at(edges, start - in_doc + block.window[at], -1)
    cover |= np.cumsum(edges[:-1]) > 0
    pairs = np.unique(in_doc * len(block.ids) + block.item[at])
    # A match that goes on to the left is part of a longer one; the others are followed to their end.
    leftmost = (at == 0) | (block.codes[at - 1] == 0) | (text[start - 1] != block.codes[at - 1])
    start, at, in_doc = start[leftmost], at[leftmost], in_doc[leftmost]
    length, going = block.window[at], np.arange(len(at))
    while len(going):
        word = block.codes[at[going] + length[going]]
        going = going[(word > 0) & (text[start[going] + length[going]] == word)]
        length[going] += 1
    by = np.lexsort((at, start, -length, in_doc))
    best = by[np.unique(in_doc[by], return_index=True)[1]]
    for d, s, n, q in zip(in_doc[best], start[best], length[best], at[best], strict=True):
        out[d] = (set(), int(n), int(block.item[q]), int(s - text_first[d]))
    for pair in pairs:
        out[pair // len(block.ids)][0].add(int(pair % len(block.ids)))
    return out


_FOUND = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("longest", pa.int64()), ("longest_item", pa.string()), ("longest_at", pa.int64()), ("cover", pa.binary())]
)
_FOUND_SQL = "struct<n_words: bigint, n_hit: bigint, items: array<string>, longest: bigint, longest_item: string, longest_at: bigint, cover: binary>"


def _search(broadcast, text_at: int, found_at: int | None, keep_text: bool):
    """Worker function: adds to each row, or renews in it, what the texts have matched."""

    def shard(batches: list[pa.RecordBatch], parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        block = broadcast.value
        hashes = np.concatenate([h for h, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
        before = [x for b in batches for x in b.column(found_at).to_pylist()] if found_at is not None else [None] * (len(first) - 1)
        cover = np.zeros(len(hashes), dtype=bool)
        for i, x in enumerate(before):
            if x and x["cover"]:
                cover[first[i] : first[i + 1]] = np.unpackbits(np.frombuffer(x["cover"], dtype=np.uint8), count=first[i + 1] - first[i])
        rows = []
        for i, (items, length, item, start) in enumerate(match_shard(hashes, first, cover, block)):
            old, own = before[i] or {"items": [], "longest": 0, "longest_item": None, "longest_at": None}, cover[first[i] : first[i + 1]]
            best = (length, item if item is None else block.ids[item], start) if length > old["longest"] else (old["longest"], old["longest_item"], old["longest_at"])
            names = sorted({*old["items"], *(block.ids[k] for k in items if block.ids[k] is not None)})
            hit = int(own.sum())
            rows.append(dict(zip(_FOUND.names, (len(own), hit, names, *best, np.packbits(own).tobytes() if hit else None), strict=True)))
        done = 0
        for b in batches:
            columns = [b.column(i) for i in range(b.num_columns) if i != found_at and (keep_text or i != text_at)]
            columns.append(pa.array(rows[done : done + b.num_rows], type=_FOUND))
            done += b.num_rows
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, size = [], [], 0
        for batch in words.small_batches(batches, text_at):
            parts.append(words.word_hashes(batch.column(text_at), words.ALPHANUMERIC))
            held.append(batch)
            size += len(parts[-1][0])
            if size >= SHARD_WORDS:
                yield from shard(held, parts)
                held, parts, size = [], [], 0
        if held:
            yield from shard(held, parts)

    return run


def _blocks(items: DataFrame, window: int) -> Iterator[Block]:
    """The benchmark's items, read one after another and cut into blocks."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), text_bytes()).toLocalIterator():
        ids.append(row[0])
        texts.append(bytes(row[1]) if row[1] is not None else None)
        size += len(texts[-1] or b"") // 4
        if size >= BLOCK_WORDS:
            yield make_block(ids, texts, window)
            ids, texts, size = [], [], 0
    yield make_block(ids, texts, window)


def _matched(docs: DataFrame, items: DataFrame, window: int, keep_text: bool) -> tuple[DataFrame, str]:
    """``docs`` with a column of what each text has matched; and that column's name."""
    spark, found = docs.sparkSession, free_name(docs, "matched")
    text = next(i for i, c in enumerate(docs.columns) if c.lower() == "text")
    blocks = list(_blocks(items, window))
    kinds = [(f.name, f.dataType.simpleString()) for f in docs.schema.fields]
    for k, block in enumerate(blocks):
        keep = keep_text or k + 1 < len(blocks)
        schema = ", ".join([f"`{c.replace('`', '``')}` {t}" for i, (c, t) in enumerate(kinds) if keep or i != text] + [f"`{found}` {_FOUND_SQL}"])
        docs = docs.mapInArrow(_search(spark.sparkContext.broadcast(block), text, len(kinds) if k else None, keep), schema)
    return docs, found


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: which benchmark items it repeats, and how much of it they cover.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``.  A match is ``window`` words of an item in a row; an item of fewer
    words must occur whole.  ``n_hit`` counts the document's words inside any
    match.  The longest match comes with its length, item and first word.
    Null texts have no words; items without an id mark words but are not
    listed.  An empty benchmark matches nothing.  Repeated rows are searched
    each on its own.
    """
    rows, found = _matched(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")), items, window, keep_text=False)
    m = F.col(found)
    return rows.select(
        "doc_id", m.n_words.alias("n_words"), m.n_hit.alias("n_hit"), F.size(m["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(m["items"], ",").cast("binary"), 256).alias("items_sha256"), (m.n_hit > 0).alias("contaminated"),
        m["items"].alias("item_ids"), m.longest.alias("longest_match"), m.longest_item.alias("longest_item"), m.longest_at.alias("longest_at"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, that repeat no benchmark item."""
    columns = docs.columns
    rows, found = _matched(docs, items, window, keep_text=True)
    return rows.where(F.col(found).n_hit == 0).select(*[f"`{c.replace('`', '``')}`" for c in columns])
