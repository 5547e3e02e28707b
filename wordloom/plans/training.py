"""Taggers trained on outside annotations: part of speech, entity type, lemma.

The models are back-off lookup tables learned with Spark aggregations: for
each context level (the word with both neighbours, with one neighbour, the
word alone, its lower-case form, its shape and suffix with a neighbour, its
shape and suffix) the most frequent label seen in training.  A test token
takes the label of the most specific level that knows its context.  Training
and tagging are joins and aggregations over token rows, so both scale with
the corpus; the model tables hold one row per distinct context seen.

Training rows are one annotator's annotations of posts written before a cut-off
time; the other annotations of that annotator are the test rows, of which
the taggers see only the words (and, for the lemmatizer, the stored tags).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.annotate import lemma_sql
from wordloom.sources.tables import DEFAULT_ANNOTATOR, distinct_posts, read_annotations, read_tweets

CUTOFF = _dt.datetime(2026, 3, 24, tzinfo=_dt.timezone.utc)
KEY = ["tweet_id", "sentence_idx", "token_idx"]


def _shape(word: Column) -> Column:
    """Letters to A/a, digits to 9, runs collapsed: 'Björk' -> 'Aa', '$31m' -> '$9a'."""
    s = F.regexp_replace(word, r"\p{Lu}", "A")
    s = F.regexp_replace(s, r"\p{Ll}", "a")
    s = F.regexp_replace(s, r"\p{N}", "9")
    return F.regexp_replace(s, r"(.)\1+", "$1")


def labelled_tokens(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR, cutoff=CUTOFF) -> DataFrame:
    """Token rows with neighbours, stored labels and a train/test flag."""
    ann = read_annotations(spark, data_dir, annotator).select("tweet_id", "sentences")
    times = distinct_posts(read_tweets(spark, data_dir).select("tweet_id", "event_time"), "event_time")
    ann = ann.join(times, "tweet_id", "left").withColumn(
        "train", F.coalesce(F.col("event_time") < F.lit(cutoff), F.lit(False))
    )
    toks = F.expr(
        "flatten(transform(coalesce(sentences, array()), (s, si) -> transform(coalesce(s.tokens, array()), (t, ti) -> "
        "named_struct('sentence_idx', si, 'token_idx', ti, 'word', t.word, "
        "'prev', coalesce(get(s.tokens, ti - 1).word, '<s>'), 'next', coalesce(get(s.tokens, ti + 1).word, '</s>'), "
        "'pos', t.pos, 'lemma', t.lemma, 'ner', t.ner))))"
    )
    rows = ann.select("tweet_id", "train", F.inline(toks))
    return rows.withColumn("lower", F.lower("word")).withColumn("shape", _shape(F.col("word"))).withColumn(
        "suffix", F.substring(F.lower("word"), -3, 3)
    )


LEVELS = [
    ["prev", "word", "next"],
    ["prev", "word"],
    ["word", "next"],
    ["word"],
    ["lower"],
    ["prev", "shape", "suffix"],
    ["shape", "suffix", "next"],
    ["shape", "suffix"],
    ["shape"],
]


def train_backoff(train: DataFrame, label: str, levels=LEVELS, min_count: int = 1) -> list[DataFrame]:
    """One model table per level: context columns and the most frequent label."""
    models = []
    for k, cols in enumerate(levels):
        counts = train.where(F.col(label).isNotNull()).groupBy(*cols, label).count()
        best = counts.groupBy(*cols).agg(F.max(F.struct("count", label)).alias("b")).where(F.col("b.count") >= min_count)
        models.append(best.select(*cols, F.col(f"b.{label}").alias(f"_l{k}")))
    return models


def apply_backoff(test: DataFrame, models: list[DataFrame], label: str, default: str, levels=LEVELS) -> DataFrame:
    out = test
    for k, (cols, model) in enumerate(zip(levels, models)):
        out = out.join(model, cols, "left")
    pick = F.coalesce(*[F.col(f"_l{k}") for k in range(len(models))], F.lit(default))
    return out.withColumn(label, pick).drop(*[f"_l{k}" for k in range(len(models))])


def _most_frequent(train: DataFrame, label: str) -> str:
    row = train.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(F.desc("count")).first()
    return row[0] if row else "O"


def _split(spark, data_dir):
    rows = labelled_tokens(spark, data_dir).checkpoint()
    return rows.where("train"), rows.where("NOT train")


def train_pos_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted part-of-speech tag of every token of the held-out annotations."""
    train, test = _split(spark, data_dir)
    models = train_backoff(train, "pos")
    features = test.select(*KEY, "word", "prev", "next", "lower", "shape", "suffix")
    return apply_backoff(features, models, "pos", _most_frequent(train, "pos")).select(*KEY, "pos")


def train_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted entity tag (one of the seven types or O) of every held-out token."""
    train, test = _split(spark, data_dir)
    models = train_backoff(train, "ner")
    features = test.select(*KEY, "word", "prev", "next", "lower", "shape", "suffix")
    return apply_backoff(features, models, "ner", "O").select(*KEY, "ner")


LEMMA_LEVELS = [["word", "pos"], ["word"], ["lower", "pos"], ["lower"]]


def train_lemmatizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted lemma of every held-out token; unseen words fall back to suffix rules by tag."""
    train, test = _split(spark, data_dir)
    models = train_backoff(train, "lemma", LEMMA_LEVELS)
    features = test.select(*KEY, "word", "lower", "pos")
    rules = F.expr(lemma_sql("word", "coalesce(pos, '')"))
    out = apply_backoff(features, models, "lemma", "", LEMMA_LEVELS)
    return out.withColumn("lemma", F.when(F.col("lemma") == "", rules).otherwise(F.col("lemma"))).select(*KEY, "lemma")
