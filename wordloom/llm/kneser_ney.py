"""Interpolated modified Kneser-Ney model over word sequences, kept as sorted hash arrays.

Counting: each task sums up its longest sequences; the sums meet in shards by the hash
of the whole sequence, so a frequent word is spread over all shards.  What they add up
to for sequences one word shorter meets in shards again, down to single words.  Every
shard writes one file for each length: a sorted array of hashes with its counts beside
it.  Files lie in the shared work folder; workers map them into memory and read only the
pages they search, so a model may be larger than the memory of a worker.  No count is
dropped.

Tasks write under a new name each time they run and pass that name on with their
counts, so a file left by a lost or repeated task is never read.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words
from wordloom.llm.tables import free_name
from wordloom.session import fresh_dir

START, END = (words.mix(np.array([x], dtype=np.uint64)) for x in (0xB0, 0xE0))
# Words summed up at once by a counting task, looked up at once by a scoring task,
# and bytes of text whose word pairs share one file; longer sequences take as many times more files.
COUNT_WORDS = 1_500_000
SCORE_WORDS = 500_000
SHARD_BYTES = 12 << 20

# Words in the longest sequences.
ORDER = 3

# Of each sequence: its count (of all but the longest, after how many different words it stands), how often
# it occurs, how often any word follows it, and how many words follow it once, twice, and more often.
_FIELDS = ("count", "occurs", "followed", "once", "twice", "more")


@dataclass(frozen=True)
class Model:
    """Files by length of sequence and shard, and the sums over the whole training text."""

    files: tuple[tuple[str, ...], ...]
    discounts: tuple[tuple[float, float, float], ...]
    tokens: int
    distinct: int
    kinds_before: float
    unseen: float  # share of the lowest-order model that goes to all words alike


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's predecessor and the token itself, and the offsets of each text's tokens.

    A text's tokens are its words and an end mark; the first follows a start mark.
    """
    hashes, first = words.word_hashes(texts, words.NOT_SPACE)
    n = len(first) - 1
    offsets = first + np.arange(n + 1)
    token = np.empty(len(hashes) + n, dtype=np.uint64)
    inside = np.ones(len(token), dtype=bool)
    inside[offsets[1:] - 1] = False
    token[inside], token[~inside] = hashes, END
    before = np.concatenate([START, token[:-1]]) if len(token) else token
    before[offsets[:-1]] = START
    return before, token, offsets


def sequences(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """``order`` rows: each token below the ones before it, the farthest first; and the offsets of each text's tokens."""
    before, token, offsets = token_pairs(texts)
    rows = [token, before]
    while len(rows) < order:
        before = np.concatenate([START, before[:-1]]) if len(before) else before
        before[offsets[:-1]] = START
        rows.append(before)
    return np.stack(rows[::-1]), offsets


def _hash(rows: np.ndarray) -> np.ndarray:
    return reduce(words.chain, rows)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards cut the range of hashes into equal parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _sum_by(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, a row that has each, and the sums of the values by key."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    sums = [np.add.reduceat(v[order], starts) if len(keys) else v for v in values]
    return ordered[starts], order[starts], sums


def _dealt(rows: np.ndarray, values: list[np.ndarray], hashes: np.ndarray, shards: int, level: int) -> Iterator[dict]:
    """A row for each shard with its part of the sequences; near ones stand together, which compresses well."""
    shard = _shard(hashes, shards)
    order = np.lexsort((*rows[1::-1], shard))
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if low < high:
            part = order[low:high]
            yield {"shard": k, "level": level, "words": rows[:, part].tobytes(), "counts": np.stack([v[part] for v in values]).tobytes()}


def _count(shards: int, order: int) -> Callable:
    def summed(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(parts, axis=1)
        hashes, row, (count,) = _sum_by(_hash(rows), [np.ones(rows.shape[1], dtype=np.int64)])
        yield from pa.Table.from_pylist(list(_dealt(rows[:, row], [count], hashes, shards, order)), schema=_PARTS).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in words.small_batches(batches, 0):
            parts.append(sequences(batch.column(0), order)[0])
            size += parts[-1].shape[1]
            if size >= COUNT_WORDS:
                yield from summed(parts)
                parts, size = [], 0
        if parts:
            yield from summed(parts)

    return run


def _save(directory: str, arrays: list[np.ndarray]) -> str:
    """Write arrays of one length one after another; returns the file's path."""
    store, root = fs.FileSystem.from_uri(directory)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.hashes"
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(np.array([len(arrays[0])], dtype=np.int64).tobytes())
        for array in arrays:
            out.write(np.ascontiguousarray(array).tobytes())
    return f"{directory}/{name}"


def _open(path: str, kinds: list[type]) -> list[np.ndarray]:
    """Map a saved file into memory; one from a remote store is fetched into an unnamed file first."""
    store, name = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        mapped = np.memmap(name, dtype=np.uint8, mode="r")
    else:
        with tempfile.TemporaryFile() as local, store.open_input_stream(name) as remote:
            while piece := remote.read(1 << 22):
                local.write(piece)
            local.flush()
            mapped = np.memmap(local, dtype=np.uint8, mode="r")
    n, at, out = int(mapped[:8].view(np.int64)[0]), 8, []
    for kind in kinds:
        size = n * np.dtype(kind).itemsize
        out.append(mapped[at : at + size].view(kind))
        at += size
    return out


# Rows with a path tell of a written file; those of level 0 have hashes of sequences and what follows these.
_PARTS_SQL = "shard int, level int, path string, sums array<double>, words binary, counts binary"
_PARTS = pa.schema([("shard", pa.int32()), ("level", pa.int32()), ("path", pa.string()), ("sums", pa.list_(pa.float64())), ("words", pa.binary()), ("counts", pa.binary())])


def _arrays(table: pa.Table, column: str, kind: type, high: int) -> np.ndarray:
    parts = [np.frombuffer(x.as_buffer(), dtype=kind).reshape(high, -1) for x in table.column(column)]
    return np.concatenate(parts, axis=1) if parts else np.zeros((high, 0), dtype=kind)


def _counts_of_counts(count: np.ndarray) -> list[float]:
    return [float((count == k).sum()) for k in (1, 2, 3, 4)]


def _merge(directory: str, shards: int, level: int, order: int) -> Callable:
    """Sum up the sequences of ``level`` words in a shard, and hand on what they say of those one word shorter."""
    top = level == order

    def run(table: pa.Table) -> pa.Table:
        shard, is_file = table.column("shard")[0].as_py(), pc.is_valid(table.column("path"))
        files, table = table.filter(is_file), table.filter(pc.invert(is_file))
        own, after = (table.filter(pc.equal(table.column("level"), k)) for k in (level, 0))
        rows, values = _arrays(own, "words", np.uint64, level), _arrays(own, "counts", np.int64, 1 if top else 2)
        hashes, row, sums = _sum_by(_hash(rows), list(values))
        rows, count, occurs = rows[:, row], sums[0], sums[-1]
        out = []
        if top:
            saved = [hashes, count.astype(np.float32)]
        else:
            context, _, followed = _sum_by(_arrays(after, "words", np.uint64, 1)[0], list(_arrays(after, "counts", np.int64, 4)))
            both = np.union1d(hashes, context)
            stats = np.zeros((len(_FIELDS), len(both)), dtype=np.float64 if level == 1 else np.float32)
            stats[:2, np.searchsorted(both, hashes)] = count, occurs
            stats[2:, np.searchsorted(both, context)] = followed
            saved = [both, *stats]
        totals = [float(occurs.sum()), float(len(hashes)), float(count.sum()), *_counts_of_counts(count)]
        out.append({"shard": shard, "level": level, "path": _save(directory, saved), "sums": totals})
        if level > 1:
            one = np.ones(len(count), dtype=np.int64)
            context, _, followed = _sum_by(_hash(rows[:-1]), [count, (count == 1) * one, (count == 2) * one, (count > 2) * one])
            out += _dealt(context[None], followed, context, shards, 0)
            # Nothing stands before the start of a text, so sequences from there keep their own counts.
            kinds = np.where(rows[1] == START, count, one) if level > 2 else one
            shorter, row, sums = _sum_by(_hash(rows[1:]), [kinds, occurs])
            out += _dealt(rows[1:, row], sums, shorter, shards, level - 1)
        return pa.concat_tables([files.cast(_PARTS), pa.Table.from_pylist(out, schema=_PARTS)])

    return run


def discounts(n: list[float]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two, and more, from the numbers of counts 1 to 4.

    Texts too small to have all four keep a discount between 0.1 and the count.
    """
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    raw = [k + 1 - (k + 2) * share * n[k + 1] / n[k] if n[k] else k + 0.5 for k in range(3)]
    return tuple(min(max(x, 0.1), k + 0.9) for k, x in enumerate(raw))


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Count the ``text`` of all rows in sequences of up to ``order`` words, two at least.  Null texts count as empty: an end mark alone."""
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    directory = fresh_dir(docs.sparkSession, "language-model")
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size * (order - 1) // SHARD_BYTES
    parts = texts.mapInArrow(_count(shards, order), _PARTS_SQL)
    for level in range(order, 0, -1):
        parts = parts.groupBy("shard").applyInArrow(_merge(directory, shards, level, order), _PARTS_SQL)
    found = {(r.level, r.shard): r for r in parts.select("shard", "level", "path", "sums").collect()}
    sums = [[sum(r.sums[k] for (of, _), r in found.items() if of == level) for k in range(7)] for level in range(1, order + 1)]
    files = tuple(tuple(found[level, k].path if (level, k) in found else "" for k in range(shards)) for level in range(1, order + 1))
    cuts = tuple(discounts(x[3:]) for x in sums)
    tokens, distinct, kinds_before, *kinds = sums[0]
    return Model(files, cuts, int(tokens), int(distinct), kinds_before, _unseen(cuts[0], kinds, distinct, kinds_before))


def _unseen(discount: tuple[float, float, float], kinds: list[float], distinct: float, total: float) -> float:
    """What the discounts take from words seen after 1, 2 and more words, as a share of all."""
    more = max(0.0, distinct - kinds[0] - kinds[1])
    return (discount[0] * kinds[0] + discount[1] * kinds[1] + discount[2] * more) / total if total else 1.0


class Lookup:
    """A model's files, opened when first needed."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.open: dict[str, list[np.ndarray]] = {}

    def _find(self, level: int, keys: np.ndarray) -> np.ndarray:
        """Stored values of sequences of ``level`` words, a row each; zeros for unknown ones."""
        files = self.model.files[level - 1]
        kinds = [np.uint64] + ([np.float32] if level == len(self.model.files) else [np.float64 if level == 1 else np.float32] * len(_FIELDS))
        keys, back = np.unique(keys, return_inverse=True)
        out = np.zeros((len(kinds) - 1, len(keys)))
        cuts = np.searchsorted(_shard(keys, len(files)), np.arange(len(files) + 1))
        for path, low, high in zip(files, cuts[:-1], cuts[1:], strict=True):
            if low == high or not path:
                continue
            if path not in self.open:
                self.open[path] = _open(path, kinds)
            stored, *values = self.open[path]
            if not len(stored):
                continue
            place = np.minimum(np.searchsorted(stored, keys[low:high]), len(stored) - 1)
            known = stored[place] == keys[low:high]
            for k, value in enumerate(values):
                out[k, low:high] = np.where(known, value[place], 0)
        return out[:, back]

    def probabilities(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability after the ones before it, and how often it was seen in training.

        ``before`` has a row for each word before the token, the farthest first, or is the last one alone.
        """
        m, before = self.model, np.atleast_2d(before)
        kinds, occurs = self._find(1, token)[:2]
        chance = (np.maximum(kinds - _discount(kinds, m.discounts[0]), 0) / m.kinds_before if m.kinds_before else 0) + m.unseen / (m.distinct + 1)
        for level in range(2, len(before) + 2):
            context = _hash(before[len(before) + 1 - level :])
            followed, *kinds = self._find(level - 1, context)[2:]
            seen = self._find(level, words.chain(context, token))[0]
            spare = np.where(followed > 0, np.array(m.discounts[level - 1]) @ np.stack(kinds) / np.maximum(followed, 1), 1.0)
            chance = np.maximum(seen - _discount(seen, m.discounts[level - 1]), 0) / np.maximum(followed, 1) + spare * chance
        return chance, occurs


def _discount(count: np.ndarray, discount: tuple[float, float, float]) -> np.ndarray:
    return np.array((0.0, *discount))[np.minimum(count, 3).astype(np.int64)]


_SCORES_SQL = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"


def _score(model: Model, text_at: int, keep_text: bool) -> Callable:
    def scored(lookup: Lookup, held: list[pa.RecordBatch], parts: list) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate([p[0] for p in parts], axis=1)
        chance, count = lookup.probabilities(rows[:-1], rows[-1])
        base = np.log10((count + 1) / (model.tokens + model.distinct + 1))
        at = 0
        for batch, (_, offsets) in zip(held, parts, strict=True):
            span = slice(at, at + offsets[-1])
            sums = [np.add.reduceat(x[span], offsets[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
            at += offsets[-1]
            columns = [batch.column(i) for i in range(batch.num_columns) if keep_text or i != text_at]
            columns.append(pa.StructArray.from_arrays([pa.array(np.diff(offsets)), *map(pa.array, sums)], names=["n_tokens", "n_known", "base_score", "score"]))
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, held, parts, size = Lookup(model), [], [], 0
        for batch in words.small_batches(batches, text_at):
            held.append(batch)
            parts.append(sequences(batch.column(text_at), len(model.files)))
            size += parts[-1][0].shape[1]
            if size >= SCORE_WORDS:
                yield from scored(lookup, held, parts)
                held, parts, size = [], [], 0
        if held:
            yield from scored(lookup, held, parts)

    return run


def score(docs: DataFrame, model: Model, keep_text: bool = False) -> tuple[DataFrame, str]:
    """``docs`` with a column of scores, and that column's name.

    The column has ``n_tokens, n_known, base_score, score``: tokens with the end
    mark, those seen in training, and the log10 probability of the text by add-one
    word frequencies and by the model.  Other columns pass through, ``text`` only
    with ``keep_text``.  Null texts score as empty ones.
    """
    at = next(i for i, c in enumerate(docs.columns) if c.lower() == "text")
    name = free_name(docs, "scores")
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for i, f in enumerate(docs.schema.fields) if keep_text or i != at]
    return docs.mapInArrow(_score(model, at, keep_text), ", ".join([*fields, f"`{name}` {_SCORES_SQL}"])), name


def score_held_out(docs: DataFrame, folds: int = 7, held_fold: int = 2, order: int = ORDER) -> DataFrame:
    """Train on all folds but one, in sequences of up to ``order`` words, and score every document.

    ``docs`` needs ``doc_id`` and ``text``.  A document's fold is the CRC-32 of its
    id, written as text, modulo ``folds``; one without id is in no fold and is
    learned from.  Returns ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``, one row per row.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held.alias("held_out"), F.col("text").cast("binary").alias("text"))
    model = train(rows.where(~F.col("held_out")), order)
    scored, name = score(rows, model)
    s = F.col(name)
    return scored.select("doc_id", "held_out", s.n_tokens.alias("n_tokens"), s.n_known.alias("n_known"), F.lit(model.tokens).cast("bigint").alias("train_tokens"), s.base_score.alias("base_score"), s.score.alias("score"))
