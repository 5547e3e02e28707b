"""High-water-mark runs: rows sharing the mark's timestamp are read once.

The annotation rows are made up for the test.
"""

import datetime as dt
import tempfile

import pytest

from wordloom.plans import incremental
from wordloom.plans.incremental import extract_new_mentions, extracted_mentions
from wordloom.schemas import TWEET_ANNOTATIONS

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def row(tweet_id, word):
    tokens = [{"word": word, "before": "", "pos": "NNP", "lemma": word.lower(), "ner": "PERSON"}]
    return (tweet_id, "tagger-a/3.2", T0, [{"tokens": tokens, "edges": []}])


def test_rows_at_the_mark_are_neither_missed_nor_repeated(spark):
    base = tempfile.mkdtemp(prefix="wordloom-incr-")
    out, state = f"{base}/out", f"{base}/state"
    first = spark.createDataFrame([row(1, "Ana")], TWEET_ANNOTATIONS)
    both = spark.createDataFrame([row(1, "Ana"), row(2, "Tom")], TWEET_ANNOTATIONS)
    extract_new_mentions(spark, first, out, state)
    extract_new_mentions(spark, both, out, state)
    extract_new_mentions(spark, both, out, state)
    got = sorted((r.tweet_id, r.match) for r in extracted_mentions(spark, state).collect())
    assert got == [(1, "Ana"), (2, "Tom")]


def test_a_run_that_fails_before_its_record_is_repeated_whole(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="wordloom-incr-")
    out, state = f"{base}/out", f"{base}/state"
    write = incremental.write_table

    def fail_at_record(df, path, **how):
        if path.endswith("/runs"):
            raise OSError("lost")
        write(df, path, **how)

    rows = spark.createDataFrame([row(1, "Ana")], TWEET_ANNOTATIONS)
    monkeypatch.setattr(incremental, "write_table", fail_at_record)
    with pytest.raises(OSError):
        extract_new_mentions(spark, rows, out, state)
    assert extracted_mentions(spark, state).count() == 0
    monkeypatch.setattr(incremental, "write_table", write)
    extract_new_mentions(spark, rows, out, state)
    assert [r.match for r in extracted_mentions(spark, state).collect()] == ["Ana"]
