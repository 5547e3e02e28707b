"""Complete annotations, masked texts and dictionary precision.  All posts and annotations here are made up."""

import re

import pytest

from tests.conftest import data_dir
from wordloom.plans import coverage, dictionaries

SENTENCES = "array<struct<tokens:array<struct<word:string,before:string,pos:string,lemma:string,ner:string>>,edges:array<struct<gov:int,dep:int,rel:string>>>>"


def sentence(*tokens):
    """Tokens as (white space before, word, tag)."""
    return ([(word, before, None, None, ner) for before, word, ner in tokens], [])


@pytest.mark.parametrize("sentences, tail, masked", [
    ([sentence(("", "Ana", "PERSON"), ("\n", "Lee", "PERSON"), (" ", "met", "O"), (" ", "@bo_1", "O"), ("", ".", None))], " \n", "[PERSON] met [HANDLE]. \n"),
    ([sentence(("", "Ana", "PERSON")), sentence((" ", "Lee", "PERSON"))], "", "[PERSON] [PERSON]"),
    ([sentence(("", "Ana", "PERSON"), ("", "@site", "O"), (" ", "a@b", "O"), (" ", "@", "O"), ("", "zoé", "O"))], "", "[PERSON]@site a@b [HANDLE]é"),
    ([sentence(("", "J.", "PERSON"), ("", "@site", "O"), (" ", "\ufdd0", "O"), ("", "@x", "O"), ("", "@", "O"), ("", "Ana", "PERSON"))], "", "[PERSON][HANDLE] \ufdd0[HANDLE]@[PERSON]"),
])
def test_names_and_handles_are_masked_and_all_else_stays(spark, sentences, tail, masked):
    text = "".join(before + word for tokens, _ in sentences for word, before, *_ in tokens) + tail
    row = spark.createDataFrame([(text, sentences)], f"text string, sentences {SENTENCES}").select(coverage.masked_text()).first()
    assert row[0] == masked


def test_posts_are_annotated_in_all_partitions(spark, monkeypatch):
    partitions, annotate = [], coverage.annotate

    def watched(posts, *args, **kwargs):
        partitions.append(posts.rdd.getNumPartitions())
        return annotate(posts, *args, **kwargs)

    monkeypatch.setattr(coverage, "annotate", watched)
    coverage.complete_annotations(spark, data_dir("sf0.001"))
    assert partitions == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_entries_inside_longer_words_are_not_confirmed(spark):
    posts = [
        (1, [sentence(("", "Kestrel", "ORGANIZATION"), (" ", "Foundation", "ORGANIZATION"), (" ", "pays", "O"))]),
        (2, [sentence(("", "Kestrels", "O"), (" ", "fly", "O"))]),
        (3, [sentence(("", "Kestrel", "PERSON"), (" ", "sang", "O"))]),
    ]
    rows = [(i, " ".join(word for word, *_ in s[0][0]), s) for i, s in posts]
    entries = [("ORGANIZATION", "Kestrel"), ("PERSON", "Kestrel"), ("ORGANIZATION", "Kestrel  Foundation"), ("ORGANIZATION", "Kestrel Foundation"), ("PERSON", "Nobody")]
    found = dictionaries.confirmed_hits(spark.createDataFrame(rows, f"tweet_id bigint, text string, sentences {SENTENCES}"), spark.createDataFrame(entries, "entity_type string, entry string"))
    assert sorted(map(tuple, found.collect())) == [
        ("ORGANIZATION", "Kestrel", 3, 1, 1 / 3), ("ORGANIZATION", "Kestrel Foundation", 1, 1, 1.0), ("PERSON", "Kestrel", 3, 1, 1 / 3),
    ]
