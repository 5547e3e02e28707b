"""Incremental PERSON extraction from annotations, driven by a high-water mark.

Each run reads only annotation rows newer than the mark saved by the previous
run, adds their PERSON tokens to the output and saves a new mark.  The mark is
the latest ``annotated_at`` processed together with the keys (tweet_id,
annotator) of the rows processed at exactly that time, so a row that shares the
mark's timestamp but arrives in a later run is still read once, and a row
already read is never read again.

A run writes its rows and keys to folders of its own and then records them, with
the mark, in one row of the table of runs.  Only recorded folders are read, so
a run that fails half-way leaves nothing behind that counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wordloom.operators.entities import find_entities
from wordloom.plans.io import write_table
from wordloom.sources.tables import DEFAULT_ANNOTATOR

_RUNS = "run int, mark timestamp, keys string, rows string"
_MENTIONS = "tweet_id bigint, sentence_idx int, token_idx int, match string"


def _recorded_runs(spark: SparkSession, state_path: str) -> list[Row]:
    try:
        return spark.read.schema(_RUNS).parquet(f"{state_path}/runs").orderBy("run").collect()
    except AnalysisException:  # no run yet
        return []


def extracted_mentions(spark: SparkSession, state_path: str) -> DataFrame:
    """The rows of all completed runs."""
    paths = [r["rows"] for r in _recorded_runs(spark, state_path)]
    return spark.read.schema(_MENTIONS).parquet(*paths) if paths else spark.createDataFrame([], _MENTIONS)


def extract_new_mentions(
    spark: SparkSession, annotations: DataFrame, output_path: str, state_path: str, annotator: str = DEFAULT_ANNOTATOR
) -> int:
    """One run: PERSON tokens of the rows newer than the mark; returns the run number.

    :func:`extracted_mentions` reads the output.
    """
    rows = annotations.where(F.col("annotator") == annotator).select("tweet_id", "annotator", "annotated_at", "sentences")
    runs = _recorded_runs(spark, state_path)
    number, mark, seen = len(runs), None, None
    if runs and runs[-1]["mark"] is not None:
        mark = F.lit(runs[-1]["mark"])
        seen = spark.read.parquet(runs[-1]["keys"])
        at_mark = rows.where(F.col("annotated_at") == mark).join(seen, ["tweet_id", "annotator"], "left_anti")
        rows = rows.where(F.col("annotated_at") > mark).unionByName(at_mark.select(*rows.columns))
    rows = rows.checkpoint()
    name = f"run-{number}-{uuid.uuid4().hex}"
    mentions_path, keys_path = f"{output_path}/{name}", f"{state_path}/keys/{name}"
    write_table(find_entities(rows.select("tweet_id", "sentences"), "PERSON").select("tweet_id", "sentence_idx", "token_idx", "match"), mentions_path)
    top = rows.agg(F.max("annotated_at")).first()[0]
    if top is None:  # nothing new: the mark stays
        top, keys_path = (runs[-1]["mark"], runs[-1]["keys"]) if runs else (None, None)
    else:
        keys = rows.where(F.col("annotated_at") == F.lit(top)).select("tweet_id", "annotator")
        if seen is not None and runs[-1]["mark"] == top:
            keys = keys.unionByName(seen)
        write_table(keys.distinct(), keys_path)
    record = spark.createDataFrame([(number, top, keys_path, mentions_path)], _RUNS)
    write_table(record.coalesce(1), f"{state_path}/runs", mode="append")
    return number
