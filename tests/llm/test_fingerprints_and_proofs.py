"""Phrase fingerprints, hash-tree proofs and whitening against brute-force versions on small rows made up for these tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import merkle, phrase_fingerprints, whitening


def phrases(text):
    found, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in found:
            found.add(text[start:end])
            start = end
    return found


def test_phrases_are_those_of_a_plain_parser():
    draw = random.Random(5)
    for text in ["".join(draw.choice("abcd é") for _ in range(500)).encode(), b"a" * 1000, b"\0\0\0a", b"x", b""]:
        own = phrase_fingerprints.phrase_hashes(np.frombuffer(text, dtype=np.uint8))
        assert len(own) == len(set(own.tolist())) == len(phrases(text))


def test_likeness_estimates_the_overlap_of_phrases(spark):
    draw = random.Random(2)
    vocabulary = ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(200)]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(400)) for _ in range(20)]
    pairs = [(i, a, a[: len(a) * (i % 5) // 4] + b[len(a) * (i % 5) // 4 :], "x") for i, (a, b) in enumerate(zip(texts, texts[1:], strict=False))]
    pairs += [(90, None, "", "x"), (91, "", "word", "x"), (92, "same", "same", None), (92, "same", "same", None)]
    rows = spark.createDataFrame(pairs, "id int, left string, right string, Fingerprint string").repartition(3)
    rows = phrase_fingerprints.add_fingerprints(rows, "left")
    rows = phrase_fingerprints.add_fingerprints(rows, "right", "other", keep_text=False)
    assert rows.columns == ["id", "left", "fingerprint", "other"]
    got = rows.select("id", phrase_fingerprints.likeness("fingerprint", "other").alias("l")).collect()
    assert len(got) == len(pairs)
    found = {r["id"]: r["l"] for r in got}
    for i, a, b, _ in pairs:
        a, b = (phrases((t or "").encode()) for t in (a, b))
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(found[i] - exact) < 0.18, (i, found[i], exact)
    assert found[90] == found[92] == 1 and found[91] == 0
    assert phrase_fingerprints.add_fingerprints(rows.select(F.lit("a").alias("text")).limit(0)).count() == 0


def joined_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [joined_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("levels", [8, 2])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)  # small blocks make trees take several rounds
    sizes = {None: 1, "a": 2, "b": 37, "ß": 64, "": 5}
    data = [(i if i % 9 else None, lang, f"text {i}" if i % 5 else None, "r") for lang, n in sizes.items() for i in range(n)]
    data += data[-2:]  # repeated rows are leaves of their own
    docs = spark.createDataFrame(data, "id int, lang string, text string, root string").repartition(4)
    leaf = merkle.record_hash(F.col("id"), F.col("text"))
    rows = merkle.add_proofs(docs.withColumn("leaf", leaf), "lang", "id")
    assert rows.columns == ["id", "lang", "text", "leaf", "siblings", "subroot", "root"]
    rows = rows.withColumn("folded", merkle.folded(F.col("leaf"), F.col("siblings"))).collect()
    assert len(rows) == len(data)
    leaves = {}
    for i, lang, text, _ in data:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)]
        leaves.setdefault(lang, []).append((i is not None, i or 0, joined_hash(*fields)))
    subroots = {lang: tree_root([h for *_, h in sorted(x)]) for lang, x in leaves.items()}
    root = tree_root([subroots[lang] for lang in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])
    assert all(r["subroot"] == subroots[r["lang"]] and r["root"] == r["folded"] == root for r in rows)


def test_no_rows_have_no_root(spark):
    empty = spark.createDataFrame([], "id int, lang string, leaf string")
    assert merkle.add_proofs(empty, "lang", "id").collect() == []


@pytest.mark.parametrize("dims,n,rank", [(40, 300, 40), (5, 50, 5), (30, 12, 11), (3, 1, 0)])
def test_whitening_equals_a_dense_decomposition(spark, dims, n, rank):
    draw = np.random.default_rng(dims)
    x = np.round(draw.standard_normal((n, dims)) * np.linspace(90, 30, dims)) + 1000
    rows = spark.createDataFrame([(i, v.tolist(), "w") for i, v in enumerate([*x, *x[:3]])], "id int, v array<double>, Whitened string").repartition(3)
    found = whitening.fit(rows.select("v"), 6)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][: min(6, rank)] if n > 1 else np.zeros(0)
    assert found.n == n and (found.sums == x.sum(axis=0)).all()
    np.testing.assert_allclose(found.eigenvalues, values, rtol=1e-9)
    assert found.identity_error < 1e-9
    placed = whitening.add_whitened(rows, "v", found)
    assert placed.columns == ["id", "v", "whitened"]
    got = np.array([r["whitened"] for r in sorted(placed.collect())])[:n]
    np.testing.assert_allclose(got.T @ got / n, np.eye(len(values)), atol=1e-9)


def test_no_vectors_have_no_whitening(spark):
    assert whitening.fit(spark.createDataFrame([], "v array<double>")) is None
