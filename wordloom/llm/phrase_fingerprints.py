"""Fingerprints of texts from the phrases a Lempel-Ziv compressor would learn from them.

A text is parsed into phrases as in LZ78: each is the shortest stretch that is not in the
dictionary yet, and joins it.  Texts that compress well together have many phrases in
common.  A fingerprint holds, for each of :data:`COORDINATES` hash functions, 16 bits that
name the phrase with the smallest hash; the share of coordinates in which two fingerprints
agree estimates the overlap of the two phrase sets (their Jaccard similarity).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words

COORDINATES = 128
# The dictionary starts anew after so many bytes of a text, which bounds its memory.
PIECE_BYTES = 1 << 20

# One hash function for each coordinate: an odd factor, modulo 2**32.
_FACTORS = words.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def phrase_ends(piece: bytes) -> np.ndarray:
    """Where each new phrase of ``piece`` ends; a last stretch that is already known adds none."""
    # Keys are a known phrase, named by its end, and one more byte.
    learned: dict[int, int] = {}
    known, phrase = learned.get, 0
    for end, byte in enumerate(piece, 1):
        key = phrase | byte
        phrase = known(key, 0)
        if not phrase:
            learned[key] = end << 8
    return np.fromiter(learned.values(), dtype=np.int64, count=len(learned)) >> 8


def phrase_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of the phrases of one text, given as its UTF-8 bytes."""
    found = []
    for at in range(0, len(text), PIECE_BYTES):
        piece = text[at : at + PIECE_BYTES]
        ends = phrase_ends(piece.tobytes())
        found.append(words.span_hashes(piece, np.concatenate([[0], ends[:-1]]), ends))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def signatures(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; one without phrases, empty or null, has an empty fingerprint."""
    data, offsets = words.text_buffers(texts)
    phrases = [phrase_hashes(data[low:high]) for low, high in zip(offsets[:-1], offsets[1:], strict=True)]
    filled = [i for i, p in enumerate(phrases) if len(p)]
    out = [b""] * len(phrases)
    if filled:
        hashes = np.concatenate([phrases[i] for i in filled]).astype(np.uint32)
        starts = np.cumsum([0] + [len(phrases[i]) for i in filled[:-1]])
        least = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS], axis=1)
        for i, row in zip(filled, words.mix(least.astype(np.uint64)).astype(np.uint16), strict=True):
            out[i] = row.tobytes()
    return pa.array(out, type=pa.binary())


def _add(text_at: int, keep_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, text_at, most=1 << 20):
            columns = [batch.column(i) for i in range(batch.num_columns) if keep_text or i != text_at]
            columns.append(signatures(batch.column(text_at)))
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    return run


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", keep_text: bool = True) -> DataFrame:
    """``docs`` with the fingerprint of the whole ``text`` of every row in a binary column ``name``.

    Equal texts have equal fingerprints; null counts as empty.  All other columns pass
    through, ``text`` only with ``keep_text``, and a column already called ``name`` is
    replaced.  Repeated rows are kept.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == name.lower() != text.lower()])
    at = next(i for i, c in enumerate(docs.columns) if c.lower() == text.lower())
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for i, f in enumerate(docs.schema.fields) if keep_text or i != at]
    return docs.mapInArrow(_add(at, keep_text), ", ".join([*fields, f"`{name}` binary"]))


def likeness(left: str, right: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; two empty fingerprints are alike, an empty and a filled one are not."""

    def part(column: str, k: Column) -> Column:
        return F.substring(F.col(column), 2 * k + 1, F.lit(2))

    places = F.sequence(F.lit(0), F.lit(COORDINATES - 1))
    agreeing = F.size(F.filter(places, lambda k: part(left, k) == part(right, k))) / F.lit(float(COORDINATES))
    return F.when((F.length(left) == 0) | (F.length(right) == 0), (F.length(left) == F.length(right)).cast("double")).otherwise(agreeing)
