"""License scan: known phrases, and short notices found despite a few typing errors.

Texts are reduced to lower-case words joined by single spaces.  A notice that
may differ in ``e`` characters is cut into ``e + 1`` pieces: at least one piece
survives any ``e`` edits, so only texts that hold a piece unchanged are looked
at, and only around it.  The fuzzy regular expression then confirms the notice
within its error bound and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.tables import text_bytes

# Phrases that name a license, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences from the notices of common licenses, in normalised form, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution": "cc-by",
    "all rights reserved no part of this": "proprietary",
}

_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def normalised(text: bytes | None) -> bytes:
    """The text's words, lower-cased (A-Z only) and joined by one space."""
    return b" ".join((text or b"").translate(_WORD_BYTES).split())


def phrase_places(text: bytes, phrase: bytes) -> list[int]:
    """Word positions at which ``phrase`` stands in a normalised text."""
    if phrase not in text:
        return []
    padded, key, places, at, word = b" " + text + b" ", b" " + phrase + b" ", [], 0, 0
    found = padded.find(key)
    while found >= 0:
        word += padded.count(b" ", at, found)
        places.append(word)
        at, found = found, padded.find(key, found + 1)
    return places


@cache
def _compiled(notice: str, errors: int) -> tuple[list[tuple[int, bytes]], regex.Pattern]:
    pieces, size = [], -(-len(notice) // (errors + 1))
    for start in range(0, len(notice), size):
        pieces.append((start, notice[start : start + size].encode()))
    return pieces, regex.compile(rf"(?be)(?<!\S)(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?!\S)")


def fuzzy_spans(text: bytes, notice: str, errors: int) -> list[tuple[int, int, int]]:
    """Start, end and number of edits of each place that holds ``notice`` within ``errors`` edits.

    Positions are bytes of the normalised text.  Overlapping finds count once.
    """
    pieces, pattern = _compiled(notice, errors)
    windows = set()
    for start, piece in pieces:
        at = text.find(piece)
        while at >= 0:
            windows.add((max(0, at - start - errors - 1), min(len(text), at - start + len(notice) + errors + 1)))
            at = text.find(piece, at + 1)
    spans: list[tuple[int, int, int]] = []
    for low, high in sorted(windows):
        if spans and low + errors + 1 < spans[-1][1]:
            continue
        shown = text[low:high].decode("latin-1")
        if low and text[low - 1] != 0x20:
            cut = shown.find(" ") + 1
            shown, low = shown[cut:], low + cut
        if match := pattern.search(shown):
            spans.append((low + match.start(), low + match.end(), sum(match.fuzzy_counts)))
    return spans


def _scan(errors_per_char: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(p.encode(), label) for p, label in PHRASES.items()]
        notices = [(n, label, int(len(n) * errors_per_char)) for n, label in NOTICES.items()]
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0), batch.column(1), strict=True):
                text = normalised(value.as_py())
                places, base, labels, score, spans = [], set(), set(), 0.0, []
                for phrase, label in phrases:
                    if found := phrase_places(text, phrase):
                        places += found
                        base.add(label)
                        score = 1.0
                for notice, label, errors in notices:
                    for start, end, edits in fuzzy_spans(text, notice, errors):
                        labels.add(label)
                        score = max(score, 1 - edits / len(notice))
                        spans.append({"label": label, "first_word": text.count(b" ", 0, start), "n_words": text.count(b" ", start, end) + 1, "edits": edits})
                rows.append(
                    {
                        "doc_id": doc_id.as_py(),
                        "n_words": text.count(b" ") + 1 if text else 0,
                        "n_base": len(places),
                        "first_word": min(places, default=None),
                        "last_word": max(places, default=None),
                        "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | labels)),
                        "score": score,
                        "spans": spans,
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return run


_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int64())])
_SCHEMA = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN))]
)


def scan_licenses(docs: DataFrame, errors_per_char: float = 0.08) -> DataFrame:
    """One row per document with the licenses it names and the notices it holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Phrases
    count at every place.  Notices may differ in ``errors_per_char`` of their
    length; ``spans`` has their label, word position, length in words and number
    of edits.  ``score`` is 1 for a phrase or an unchanged notice, less for an
    edited one, 0 for none.  A null or empty text has no words and no labels.
    Repeated rows are scanned each on its own.
    """
    span = "array<struct<label: string, first_word: bigint, n_words: bigint, edits: bigint>>"
    schema = f"doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, spans {span}"
    return docs.select(F.col("doc_id").cast("bigint"), text_bytes()).mapInArrow(_scan(errors_per_char), schema)
