"""Quality classifier: texts that a language model of trusted texts finds unlikely are dropped.

The model (interpolated modified Kneser-Ney over word sequences) learns from three
quarters of the trusted texts.  Its counts lie in shards by hash; the word
sequences of each batch of documents are joined with the shards they fall in, which gives
every document's perplexity.  How unlikely a good text may be differs by language, so
each language's threshold is a quantile over all its trusted texts that the model has
not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import kneser_ney
from wordloom.llm.tables import free_name

# Share of the trusted texts that trains the model; all others set thresholds.
TRAINING_SHARE = 0.75
# Steps of log perplexity in which trusted texts are counted, so that a quantile needs no list of all texts.
STEPS = 10_000


def _badness(name: str):
    s = F.col(name)
    return -s.score / s.n_tokens


def _judged(docs: DataFrame, labels: DataFrame, quantile: float, noise: float, min_calibration_texts: int, sample_texts: int | None, keep_text: bool) -> tuple[DataFrame, str]:
    """``docs`` with a column ``n_tokens, log_perplexity, threshold, kept``, and that column's name."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    trusted = texts.select("doc_id", "lang").join(good, "doc_id", "left_semi")
    place, share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30), F.lit(TRAINING_SHARE)
    if sample_texts is not None:
        shares = trusted.groupBy(F.col("lang").alias("of")).agg(F.least(share, sample_texts / F.count("*")).alias("share"))
        trusted, share = trusted.join(F.broadcast(shares), F.col("lang").eqNullSafe(F.col("of"))), F.col("share")
    trains = trusted.where(place < share).select("doc_id").distinct().checkpoint()
    model = kneser_ney.train(texts.join(trains, "doc_id", "left_semi"))

    scored, name = kneser_ney.score(docs, model, keep_text)
    held_out = good.join(trains, "doc_id", "left_anti")
    if keep_text:
        seen, bad = kneser_ney.score(texts.join(held_out, "doc_id", "left_semi"), model)
    else:
        scored = scored.checkpoint()
        seen, bad = scored, name
    step = F.ceil(_badness(bad) * STEPS) / STEPS
    unseen = seen.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("of"), step.alias("bad")).join(held_out, "doc_id", "left_semi")
    counts = unseen.groupBy("of", "bad").agg(F.count("*").alias("texts")).checkpoint()
    edge = F.percentile("bad", F.lit(quantile), F.col("texts"))
    overall = counts.agg(edge).first()[0]
    by_language = counts.groupBy("of").agg(edge.alias("edge"), F.sum("texts").alias("texts")).where(F.col("texts") >= min_calibration_texts).drop("texts")
    lang = next(c for c in docs.columns if c.lower() == "lang")
    of, limit, verdict = free_name(scored, "threshold_lang"), free_name(scored, "threshold_edge"), free_name(scored, "verdict")
    joined = scored.join(F.broadcast(by_language.toDF(of, limit)), F.col(lang).cast("string").eqNullSafe(F.col(of)), "left")
    threshold = F.coalesce(F.col(limit), F.lit(overall).cast("double")) + noise / F.sqrt(F.col(name).n_tokens)
    bad = _badness(name)
    kept = (F.col(name).n_tokens > 1) & F.coalesce(bad <= threshold, F.lit(True))
    value = F.struct(F.col(name).n_tokens.alias("n_tokens"), bad.alias("log_perplexity"), threshold.alias("threshold"), kept.alias("kept"))
    return joined.withColumn(verdict, value).drop(of, limit, name), verdict


def judge_by_perplexity(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, noise: float = 1.5, min_calibration_texts: int = 20, sample_texts: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, log_perplexity, threshold, kept``.

    ``docs`` needs ``doc_id, lang, text`` and ``labels`` needs ``doc_id, quality,
    toxic``.  ``log_perplexity`` is the mean negative log10 probability of a token.
    A document is kept when it lies no higher than the ``quantile`` of its language,
    plus ``noise`` over the square root of its tokens, as chance moves the mean of a
    short text.  Three quarters of the trusted texts train the model, or about
    ``sample_texts`` of each language if that is given and fewer; the quantile is
    over all the others.
    Missing languages and those with fewer than ``min_calibration_texts`` trusted
    texts outside training use the quantile over all languages; without any trusted
    text there is no threshold and nothing is dropped for it.
    Null texts and texts without words are dropped.  Repeated rows are judged each
    on its own.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "text")
    judged, verdict = _judged(rows, labels, quantile, noise, min_calibration_texts, sample_texts, keep_text=False)
    return judged.select("doc_id", f"{verdict}.*")


def keep_good_texts(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, noise: float = 1.5, min_calibration_texts: int = 20, sample_texts: int | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_by_perplexity` keeps."""
    judged, verdict = _judged(docs, labels, quantile, noise, min_calibration_texts, sample_texts, keep_text=True)
    return judged.where(F.col(verdict).kept).select(*[f"`{c.replace('`', '``')}`" for c in docs.columns])
