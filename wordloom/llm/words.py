"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Tasks that work on word sequences (matching, language models, near-duplicate
sets) read an Arrow column of UTF-8 bytes and never build a Python object per
word.  A word's hash is a polynomial of its bytes modulo 2**64, taken from
running sums, then mixed so that every bit depends on every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes that a word may hold, for each rule the operators use.
_ALL = np.arange(256)
NOT_SPACE = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
ALPHANUMERIC = (_ALL >= 0x80) | ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A))
_LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

# Bytes hashed in one go; a longer text is cut between two words.
PIECE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence, from the hash of its head and that of its last part."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right + np.uint64(0x2545F4914F6CDD1D))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``data`` from each ``start`` up to its ``end``; equal bytes hash alike wherever they stand."""
    up, down = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the n + 1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], text_at: int, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have at most ``most`` bytes, or one text.

    Spark cuts batches by rows; what a task holds should depend on bytes.
    """
    for batch in batches:
        offsets, low = text_buffers(batch.column(text_at))[1], 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high
        pa.default_memory_pool().release_unused()


def word_hashes(column: pa.Array, in_word: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the n + 1 offsets of each text's words.

    ``in_word`` says for each byte whether words hold it, after A-Z were lower-cased.
    """
    data, offsets = text_buffers(column)
    hashes: list[np.ndarray] = []
    firsts: list[np.ndarray] = []
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data):  # cut where a text ends or no word is running
            gaps = np.flatnonzero(~in_word[_LOWER[data[max(at, end - 4096) : end]]])
            text_end = offsets[np.searchsorted(offsets, end, side="right") - 1]
            cut = max(text_end, max(at, end - 4096) + gaps[-1] + 1 if len(gaps) else 0)
            if cut > at:
                end = int(cut)
                break
            end = min(end + 4096, len(data))
        piece = data[at:end]
        if lower:
            piece = _LOWER[piece]
        inside = in_word[piece]
        bounds = np.unique(np.clip(offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, side="right")] - at, 0, len(piece)))
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        inner = bounds[(bounds > 0) & (bounds < len(piece))]
        starts[inner] = inside[inner]
        ends[inner - 1] = inside[inner - 1]
        start, end_ = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = _Powers.to(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[end_] - sums[start]) * down[start]))
        firsts.append(start + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets).astype(np.int64)
