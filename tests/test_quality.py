"""Queries judged by accuracy, bounds or a brute-force recomputation rather than SQL."""

import itertools
import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wordloom.plans import mentions, training
from wordloom.sources.tables import read_annotations, read_tweets

SMALL = "sf0.001"


def _gold_posts(spark, d):
    ann = read_annotations(spark, d).select("tweet_id", "sentences")
    text = read_tweets(spark, d).dropDuplicates(["tweet_id"]).select("tweet_id", "text")
    rebuilt = F.expr(
        "array_join(transform(sentences, s -> array_join(transform(s.tokens, t -> concat(t.before, t.word)), '')), '')"
    )
    return ann.join(text, "tweet_id").where(rebuilt == F.regexp_replace("text", r"\s+$", ""))


@pytest.mark.parametrize("query,label", [(training.train_pos_tagger, "pos"), (training.train_entity_tagger, "ner"), (training.train_lemmatizer, "lemma")])
def test_trained_taggers_meet_their_bars(spark, query, label):
    d = data_dir("sf0.01")
    gold = training.labelled_tokens(spark, d).where("NOT train")
    j = gold.join(query(spark, d).withColumnRenamed(label, "pred"), training.KEY)
    assert j.count() == gold.count()
    if label == "ner":
        g = j.where("ner IS NOT NULL")
        assert g.where("pred = ner").count() >= 0.95 * g.count()
        named = g.where("ner != 'O'")
        assert named.where("pred = ner").count() >= 0.85 * named.count()
    else:
        assert j.where(f"pred = {label}").count() >= (0.95 if label == "pos" else 0.97) * j.count()


def _runs(spark, d):
    return mentions.mentions(spark, d).collect()


def test_cooccurrence_components_against_union_find(spark):
    d = data_dir(SMALL)
    ann = read_annotations(spark, d).select("sentences").collect()
    from wordloom.operators.entities import mention_runs

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    df = spark.createDataFrame([(i, r.sentences) for i, r in enumerate(ann)], "k bigint, sentences " + read_annotations(spark, d).schema["sentences"].dataType.simpleString())
    per_row = defaultdict(set)
    for r in mention_runs(df).collect():
        if r.entity_type in ("PERSON", "ORGANIZATION", "LOCATION"):
            per_row[r.k].add((r.entity_type, r.match))
    for nodes in per_row.values():
        for n in nodes:
            parent.setdefault(n, n)
        nodes = sorted(nodes)
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp_min = defaultdict(lambda: None)
    for n in parent:
        r = find(n)
        comp_min[r] = n if comp_min[r] is None or n < comp_min[r] else comp_min[r]
    want = {n: comp_min[find(n)] for n in parent}
    got = {(r.entity_type, r.match): (r.comp_type, r.comp_match) for r in mentions.entity_cooccurrence_components(spark, d).collect()}
    assert got == want


def test_name_clusters_against_brute_force(spark):
    import unicodedata

    d = data_dir(SMALL)
    names = sorted({r.match for r in _runs(spark, d) if r.entity_type == "PERSON"})
    norm = {m: unicodedata.normalize("NFC", m).lower() for m in names}
    parent = {v: v for v in set(norm.values())}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def inside(a, b):
        wa, wb = a.split(" "), b.split(" ")
        return any(wb[i:i + len(wa)] == wa for i in range(len(wb) - len(wa) + 1))

    vals = sorted(parent)
    for a, b in itertools.combinations(vals, 2):
        if inside(a, b) or inside(b, a):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vals:
        groups[find(v)].append(v)
    smallest = {v: min(groups[find(v)]) for v in vals}
    got = {r.match: r.cluster for r in mentions.name_variant_clusters(spark, d).collect()}
    assert got == {m: smallest[norm[m]] for m in names}
