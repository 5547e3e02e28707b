"""The corpus operators applied to the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import curriculum, divergence, kneser_ney, near_duplicates, notices, perplexity, sharding, suffix_match, url_rules, warc, whitening
from wordloom.llm.tables import read

# Sites whose pages are wanted or not; more specific rules win over shorter ones.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def histogram_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the histogram rule for every document."""
    return divergence.judge_by_divergence(read(spark, data_dir, "documents", "doc_id", "lang", "text"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document repeats verbatim."""
    return suffix_match.find_contamination(read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "benchmark", "item_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside one fold."""
    return kneser_ney.score_held_out(read(spark, data_dir, "documents", "doc_id", "text"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix has of every document, at which training times, and where in the mixed corpus."""
    return curriculum.place_documents(read(spark, data_dir, "documents", "doc_id", "source", "text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is wanted, by site rules and blocked words."""
    rules = [url_rules.site_rule(site, verdict) for site, verdict in SITE_RULES.items()] + url_rules.default_rules()
    return url_rules.judge_urls(read(spark, data_dir, "pages", "page_id", "url"), rules)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of every document under a model of trusted texts."""
    return perplexity.judge_by_perplexity(read(spark, data_dir, "documents", "doc_id", "lang", "text"), read(spark, data_dir, "labels", "doc_id", "quality", "toxic"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles."""
    return near_duplicates.find_near_duplicates(read(spark, data_dir, "documents", "doc_id", "text"), shingle_words=2)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from the archives it was written to."""
    return warc.archive_round_trip(read(spark, data_dir, "pages", "page_id", "url", "html"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names, and notices it holds with few errors."""
    return notices.scan_licenses(read(spark, data_dir, "documents", "doc_id", "text"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in it for every document after a uniform shuffle into 16 shards."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    payload = F.struct("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shuffle_into_shards(docs, 16, payload=payload).withColumn("grown_shard", F.lit(None).cast("int"))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Whitened coordinates of every embedding, in steps of 1/64, a row for each component.

    Embeddings that are null, empty, hold a null or non-finite entry, or have another
    length than most are left out.
    """
    rows = read(spark, data_dir, "embeddings", "vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where("size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
    length = rows.select(F.mode(F.size("embedding"), True)).first()[0]
    rows = rows.where(F.size("embedding") == F.lit(length)).select("vec_id", F.transform("embedding", lambda c: F.floor(64 * c) + 1_000_000).alias("x"))
    found = whitening.fit(rows.select("x"), components)
    shape = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if found is None:
        return spark.createDataFrame([], shape)
    # Exact at any n: differences fit a bigint, their squares need a decimal.
    off = F.zip_with("x", F.lit([int(s) for s in found.sums]), lambda x, s: (found.n * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)")).cast("bigint")
    placed = whitening.add_whitened(rows.withColumn("deviation", deviation), "x", found)
    explained = F.lit([float(e) / found.variance for e in found.eigenvalues])
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )
