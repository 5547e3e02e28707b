"""Matcher semantics on small hand-built annotations.

All sentences, names and tags below are made up for the tests.
"""

import pytest
from pyspark.sql import Row
from wordloom.operators.entities import find_entities
from wordloom.operators.relations import relations_by_verb
from wordloom.operators.token_pattern import match_token_pattern
from wordloom.schemas import ANNOTATIONS
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("sentences", ANNOTATIONS)])


def tok(word, ner="O", pos="NN", lemma=None, before=" "):
    return {"word": word, "before": before, "pos": pos, "lemma": lemma or word.lower(), "ner": ner}


def sent(tokens, edges=()):
    return {"tokens": tokens, "edges": [{"gov": g, "dep": d, "rel": r} for g, d, r in edges]}


def frame(spark, *rows):
    return spark.createDataFrame([(i, list(r)) for i, r in enumerate(rows)], SCHEMA)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is not None, x) for x in t))


def test_entity_tokens_and_whole_runs(spark):
    s = sent([tok("Ana", "PERSON", before=""), tok("Maria", "PERSON"), tok("Ruiz", "PERSON"), tok("met"), tok("Tom", "PERSON")])
    df = frame(spark, [s])
    assert rows(find_entities(df, "person"), "token_idx", "match") == [(0, "Ana"), (1, "Maria"), (2, "Ruiz"), (4, "Tom")]
    grouped = find_entities(df, "PERSON", group=True)
    assert rows(grouped, "start_token", "end_token", "match") == [(0, 2, "Ana Maria Ruiz"), (4, 4, "Tom")]


def test_runs_end_at_sentence_boundary_and_null_tags(spark):
    df = frame(spark, [sent([tok("Ask"), tok("Ana", "PERSON")]), sent([tok("Tom", "PERSON", before=""), tok("x", None), tok("Li", "PERSON")])])
    assert rows(find_entities(df, "PERSON", group=True), "sentence_idx", "match") == [(0, "Ana"), (1, "Li"), (1, "Tom")]


def test_money_run_joins_with_one_space(spark):
    df = frame(spark, [sent([tok("£", "MONEY", before=""), tok("5", "MONEY", before=""), tok("million", "MONEY")])])
    assert rows(find_entities(df, "MONEY", group=True), "match") == [("£ 5 million",)]
    m = match_token_pattern(df, "([ner:MONEY]+)")
    assert rows(m, "match", "groupNum1") == [("£5 million", "£5 million")]


def test_output_column_clash_and_prefix(spark):
    df = frame(spark, [sent([tok("Ana", "PERSON")])]).withColumn("match", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("x"))
    with pytest.raises(ValueError):
        find_entities(df, "PERSON")
    out = find_entities(df, "PERSON", prefix="p_")
    assert rows(out, "match", "p_match") == [("x", "Ana")]


def test_token_pattern_optional_group_is_null(spark):
    df = frame(spark, [sent([tok("a", before=""), tok("c")])])
    m = match_token_pattern(df, "([word:a]) ([word:b])?")
    assert rows(m, "match", "groupNum1", "groupNum2") == [("a", "a", None)]


def test_token_pattern_leftmost_non_overlapping(spark):
    words = [tok("Quillby", "PERSON", before=""), tok("then"), tok("lends", lemma="lend"), tok("40", "PERCENT"), tok("%", "PERCENT", before=""),
             tok("Orla", "PERSON"), tok("lends", lemma="lend"), tok("half", "PERCENT")]
    df = frame(spark, [sent(words)])
    m = match_token_pattern(df, "([ner:PERSON]) []{0,1} [lemma:lend] ([ner:PERCENT]+)")
    assert rows(m, "start_token", "groupNum1", "groupNum2") == [(0, "Quillby", "40%"), (5, "Orla", "half")]


def test_token_pattern_that_can_match_nothing(spark):
    df = frame(spark, [sent([tok("see", before=""), tok("Orla", "PERSON"), tok("Quill", "PERSON")])])
    assert rows(match_token_pattern(df, "[ner:PERSON]*"), "start_token", "match") == [(1, "Orla Quill")]


def test_token_pattern_bounded_repeat_keeps_first_three(spark):
    words = [tok("died", lemma="die", before="")] + [tok(w, "LOCATION") for w in ["A", "B", "C", "D"]]
    m = match_token_pattern(frame(spark, [sent(words)]), "[lemma:/die|visit/] [tag:IN]? ([ner:LOCATION]{1,3})")
    assert rows(m, "start_token", "end_token", "groupNum1") == [(0, 3, "A B C")]


def test_long_sentence_does_not_overflow(spark):
    words = [tok("Ann", "PERSON", before="")] + [tok("Ann", "PERSON") for _ in range(20000)] + [tok("gives", lemma="donate"), tok("5", "MONEY")]
    m = match_token_pattern(frame(spark, [sent(words)]), "([ner:PERSON]+) [lemma:donate] ([ner:MONEY]+)")
    assert rows(m, "start_token", "end_token") == [(0, 20002)]


def _graph():
    # "Ana and Tom died" with a conjunct sharing the subject edge, plus a cycle.
    toks = [tok("Ana", "PERSON", before=""), tok("and"), tok("Tom", "PERSON"), tok("died", lemma="die"), tok("in"), tok("Oslo", "LOCATION")]
    edges = [(3, 0, "nsubj"), (3, 2, "nsubj"), (0, 2, "conj_and"), (3, 5, "prep_in"), (5, 3, "dep"), (3, 9, "nsubj")]
    return sent(toks, edges)


def test_relations_by_verb_distinct_per_row(spark):
    s = sent([tok("Ann", before=""), tok("says", lemma="say"), tok("hi")], [(1, 0, "nsubj"), (1, 2, "dobj")])
    df = frame(spark, [s, s], [s])
    out = relations_by_verb(df, "say")
    assert rows(out, "row_id", "subject", "object", "verb") == [(0, "Ann", "hi", "says"), (1, "Ann", "hi", "says")]
    assert relations_by_verb(df, "/say/").count() == 0


def test_relations_by_verb_pairs_and_missing_sides(spark):
    s = sent([tok("A", before=""), tok("B"), tok("gave", lemma="give"), tok("C"), tok("D")],
             [(2, 0, "nsubj"), (2, 1, "nsubj"), (2, 3, "iobj"), (2, 4, "dobj")])
    lone = sent([tok("went", lemma="give", before="")])
    passive = sent([tok("X", before=""), tok("given", lemma="give")], [(1, 0, "nsubjpass")])
    out = relations_by_verb(frame(spark, [s], [lone], [passive]), "give")
    assert rows(out, "subject", "object") == [
        (None, "X"), ("A", "C"), ("A", "D"), ("B", "C"), ("B", "D"),
    ]


def test_null_and_empty_annotations_give_no_rows(spark):
    df = spark.createDataFrame([(1, None), (2, [])], SCHEMA)
    assert find_entities(df, "PERSON").count() == 0
    assert match_token_pattern(df, "([ner:PERSON]+)").count() == 0
    assert relations_by_verb(df, "say").count() == 0


def test_a_missing_tag_passes_no_test(spark):
    df = frame(spark, [sent([tok("Ana", "PERSON"), tok("sang", None), tok("well")])])
    assert rows(match_token_pattern(df, "[!ner:PERSON]"), "match") == [("well",)]
    assert rows(match_token_pattern(df, "[!ner:PERSON | word:sang]"), "match") == [("sang",), ("well",)]
