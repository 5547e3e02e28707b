"""Quality rule: how far a text's histograms lie from those of its language.

Every text gives two histograms: characters by class, and common words by
word.  Those of all texts of a language that pass the counting rules add up to
the language's references.  A text is dropped when the Jensen-Shannon distance
of either histogram to its reference is large, as it is for symbol soup, shouted
text and bare word lists.  Short texts have noisy histograms, so each distance
counts only above a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm import words
from wordloom.llm.tables import text_bytes

# The most common function words of each supported language.
COMMON_WORDS = {
    "en": "the of and to a in that is was for it with as on be at by this from are",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au avec ce",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}

WINDOW = 5
_CLASSES = ("space", "lower", "upper", "digit", "sentence mark", "symbol", "other ASCII", "beyond ASCII", "continuation")
_SPACE, _LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL, _OTHER, _WIDE, _CONTINUATION = range(len(_CLASSES))


def _classes() -> np.ndarray:
    table = np.full(256, _OTHER, dtype=np.uint8)
    table[~words.NOT_SPACE] = _SPACE
    table[0x61:0x7B], table[0x41:0x5B], table[0x30:0x3A] = _LOWER, _UPPER, _DIGIT
    table[list(b".,;:!?'\"-()")] = _MARK
    table[list(b"#*$%&|<>")] = _SYMBOL
    table[0x80:0xC0], table[0xC0:] = _CONTINUATION, _WIDE
    return table


_CLASS_OF = _classes()


def _common() -> np.ndarray:
    listed = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    return np.sort(words.word_hashes(pa.array([" ".join(listed).encode()]), words.ALPHANUMERIC)[0])


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    key = hashes[:n]
    for k in range(1, window):
        key = words.chain(key, hashes[k : k + n])
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[group] > 1)
    if not len(starts):
        return 0
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    cover[starts] += 1
    cover[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(cover)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    common = _common()
    for batch in words.small_batches(batches, 2):
        text = batch.column(batch.num_columns - 1)
        data, offsets = words.text_buffers(text)
        exact, first = words.word_hashes(text, words.NOT_SPACE, lower=False)
        plain, plain_first = words.word_hashes(text, words.ALPHANUMERIC)
        slot = np.searchsorted(common, plain)
        slot[common[np.minimum(slot, len(common) - 1)] != plain] = len(common)
        rows = []
        for i in range(batch.num_rows):
            own = data[offsets[i] : offsets[i + 1]]
            chars = np.bincount(_CLASS_OF[own], minlength=len(_CLASSES))
            lines = [x for x in own.tobytes().split(b"\n") if x.strip()]
            rows.append(
                {
                    "n_words": first[i + 1] - first[i],
                    "word_chars": chars[_LOWER:_CONTINUATION].sum(),
                    "n_symbols": chars[_SYMBOL],
                    "n_dup_lines": len(lines) - len(set(lines)),
                    "n_repeat_words": repeated_words(exact[first[i] : first[i + 1]]),
                    "chars": chars[:_CONTINUATION],
                    "common": np.bincount(slot[plain_first[i] : plain_first[i + 1]], minlength=len(common) + 1),
                }
            )
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        columns += [pa.array([r[c] for r in rows], type=pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        columns += [pa.array([r[c] for r in rows], type=pa.list_(pa.int64())) for c in ("chars", "common")]
        yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])


def _share(histogram: str) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    return F.transform(histogram, lambda x: x / total)


def _distance(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(own, reference, lambda p, q: term(p, q) + term(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judge_by_divergence(
    docs: DataFrame,
    max_char_distance: float = 0.27,
    max_word_distance: float = 0.29,
    noise: float = 0.7,
    min_chars: int = 50,
    min_words: int = 30,
    min_reference_texts: int = 20,
) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``; other columns are ignored.
    ``base_failed`` marks texts of under 10 words or with over 20% of their words
    in repeated five-word windows.  A null text has no words and fails.  A
    missing language is a language of its own.  A language with fewer than
    ``min_reference_texts`` passing texts has no reference, and a distance below
    its minimum length is not taken; such distances are null and never drop a
    text.  Chance moves the histograms of short texts, so ``noise`` over the square
    root of the length is added to each limit.  Repeated rows are judged each on its own.
    """
    schema = "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, chars array<bigint>, common array<bigint>"
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), text_bytes()).mapInArrow(_features, schema)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).checkpoint()
    n_common = len(_common()) + 1

    def summed(histogram: str, bins: int) -> Column:
        total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
        return F.array(*[F.sum(F.when(total > 0, F.col(histogram)[i] / total)) for i in range(bins)])

    references = (
        rows.where(~F.col("base_failed") & (F.col("n_words") >= min_words))
        .groupBy(F.col("lang").alias("ref_lang"))
        .agg(F.count("*").alias("texts"), summed("chars", _CONTINUATION).alias("ref_chars"), summed("common", n_common).alias("ref_common"))
        .where(F.col("texts") >= min_reference_texts)
    )
    joined = rows.join(references, F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    long_enough = F.col("word_chars") >= min_chars
    judged = joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(long_enough, _distance(_share("chars"), _share("ref_chars"))).alias("char_distance"),
        F.when(F.col("n_words") >= min_words, _distance(_share("common"), _share("ref_common"))).alias("word_distance"),
    )


    def within(distance: str, limit: float, length: str) -> Column:
        return F.coalesce(F.col(distance) <= limit + noise / F.sqrt(length), F.lit(True))

    near = within("char_distance", max_char_distance, "word_chars") & within("word_distance", max_word_distance, "n_words")
    return judged.withColumn("kept", ~F.col("base_failed") & near)
