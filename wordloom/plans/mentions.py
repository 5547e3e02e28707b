"""Corpus analytics over entity mentions.

A mention is a maximal run of adjacent tokens of one sentence sharing one of
the seven entity types, in one annotator's output, its words joined by one
space and compared exactly.  Post times and authors come from ``tweets``,
where redelivered copies of a post are equal, so one row per ``tweet_id``
stands for the post.

Scale notes: mentions are computed per row with no shuffle.  Before joining
with posts, mentions are pre-aggregated per post (and text), which shrinks the
join's input to one row per post and text.  Aggregations by author run with
map-side partial aggregation, so a very active author costs no single task
more than its distinct keys.  Per-group rankings go through
:func:`wordloom.functions.ranking.top_k_per_group`.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.components import connected_components
from wordloom.functions.ranking import top_k_per_group
from wordloom.operators.entities import entity_runs_sql, mention_runs
from wordloom.plans.extraction import MENTION_RUNS_SQL
from wordloom.sources.tables import DEFAULT_ANNOTATOR, distinct_posts, read_annotations, read_tweets


def mentions(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """tweet_id, sentence_idx, start_token, end_token, entity_type, match."""
    ann = read_annotations(spark, data_dir, annotator).select("tweet_id", "sentences")
    return mention_runs(ann).drop("sentences")


def posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return distinct_posts(read_tweets(spark, data_dir).select("tweet_id", *columns), *columns)


POSTS_SQL = "posts AS (SELECT DISTINCT tweet_id, username, event_time FROM tweets)"
_WITH_RUNS = "WITH " + MENTION_RUNS_SQL + ", " + POSTS_SQL + "\n"


# --- per day and hour ----------------------------------------------------------------

def entity_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and posts per UTC event day and entity type."""
    per_post = mentions(spark, data_dir).groupBy("tweet_id", "entity_type").agg(F.count("*").alias("n"))
    days = posts(spark, data_dir, "event_time").select("tweet_id", F.to_date("event_time").alias("day"))
    return (
        per_post.join(days, "tweet_id")
        .groupBy("day", "entity_type")
        .agg(F.sum("n").alias("mentions"), F.count("*").alias("posts"))
    )


ENTITY_COUNTS_BY_DAY_SQL = _WITH_RUNS + """
SELECT CAST(p.event_time AS DATE) AS day, r.entity_type, count(*) AS mentions, count(DISTINCT r.tweet_id) AS posts
FROM runs r JOIN posts p USING (tweet_id) GROUP BY 1, 2
"""


def top_entities_per_hour(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most mentioned texts per hour and entity type (ties by text)."""
    per_post = mentions(spark, data_dir).groupBy("tweet_id", "entity_type", "match").agg(F.count("*").alias("n"))
    hours = posts(spark, data_dir, "event_time").select("tweet_id", F.date_trunc("hour", "event_time").alias("hour"))
    counts = per_post.join(hours, "tweet_id").groupBy("hour", "entity_type", "match").agg(F.sum("n").alias("mentions"))
    ranked = top_k_per_group(counts, ["hour", "entity_type"], [F.desc("mentions"), F.asc("match")], k, "match")
    return ranked.select("hour", "entity_type", F.col("rank").cast("int"), "match", "mentions")


TOP_ENTITIES_PER_HOUR_SQL = _WITH_RUNS + """,
c AS (SELECT date_trunc('hour', p.event_time) AS hour, r.entity_type, r.match, count(*) AS mentions
      FROM runs r JOIN posts p USING (tweet_id) GROUP BY 1, 2, 3)
SELECT hour, entity_type, CAST(rank AS INT) AS rank, match, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY hour, entity_type ORDER BY mentions DESC, match) AS rank FROM c)
WHERE rank <= 3
"""


def trending_entities(spark: SparkSession, data_dir: str, min_mentions: int = 10, min_score: float = 3.0) -> DataFrame:
    """Names whose mentions on a day jump above their average of the seven days before."""
    m = mentions(spark, data_dir).where(F.col("entity_type").isin("PERSON", "ORGANIZATION"))
    per_post = m.groupBy("tweet_id", "entity_type", "match").agg(F.count("*").alias("n"))
    all_posts = posts(spark, data_dir, "event_time").select("tweet_id", F.to_date("event_time").alias("day"))
    first_day = all_posts.agg(F.min("day")).first()[0]
    daily = (
        per_post.join(all_posts, "tweet_id")
        .groupBy("day", "entity_type", "match")
        .agg(F.sum("n").alias("mentions"))
        .withColumn("day_no", F.datediff("day", F.lit(first_day or _dt.date(1970, 1, 1))))
    )
    week_before = Window.partitionBy("entity_type", "match").orderBy("day_no").rangeBetween(-7, -1)
    scored = daily.withColumn("prior", F.coalesce(F.sum("mentions").over(week_before), F.lit(0)).cast("bigint"))
    scored = scored.withColumn("score", F.col("mentions") / (F.lit(1.0) + F.col("prior") / F.lit(7.0)))
    return scored.where(
        (F.col("day_no") >= 7) & (F.col("mentions") >= min_mentions) & (F.col("score") >= min_score)
    ).select("day", "entity_type", "match", "mentions", "prior", "score")


TRENDING_ENTITIES_SQL = _WITH_RUNS + """,
d AS (SELECT CAST(p.event_time AS DATE) AS day, r.entity_type, r.match, count(*) AS mentions
      FROM runs r JOIN posts p USING (tweet_id) WHERE r.entity_type IN ('PERSON', 'ORGANIZATION') GROUP BY 1, 2, 3),
first AS (SELECT min(CAST(event_time AS DATE)) AS d0 FROM tweets),
sc AS (SELECT d.*, (SELECT coalesce(sum(x.mentions), 0) FROM d x WHERE x.entity_type = d.entity_type AND x.match = d.match
                   AND x.day >= d.day - 7 AND x.day <= d.day - 1) AS prior FROM d)
SELECT day, entity_type, match, mentions, CAST(prior AS BIGINT) AS prior, mentions / (1 + prior / 7.0) AS score
FROM sc, first WHERE day >= d0 + 7 AND mentions >= 10 AND mentions / (1 + prior / 7.0) >= 3
"""


# --- co-occurrence -----------------------------------------------------------------

def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in which a person and an organisation are mentioned together.

    One shuffle groups each post's distinct people and organisations; the
    pairs are then produced inside the post and counted with partial
    aggregation.
    """
    m = mentions(spark, data_dir).where(F.col("entity_type").isin("PERSON", "ORGANIZATION"))
    per_post = m.groupBy("tweet_id").agg(
        F.collect_set(F.when(F.col("entity_type") == "PERSON", F.col("match"))).alias("people"),
        F.collect_set(F.when(F.col("entity_type") == "ORGANIZATION", F.col("match"))).alias("orgs"),
    )
    pairs = per_post.select(F.explode("people").alias("person"), "orgs").select(
        "person", F.explode("orgs").alias("organization")
    )
    return pairs.groupBy("person", "organization").agg(F.count("*").alias("posts"))


ENTITY_COOCCURRENCE_SQL = "WITH " + MENTION_RUNS_SQL + """,
pe AS (SELECT DISTINCT tweet_id, match FROM runs WHERE entity_type = 'PERSON'),
og AS (SELECT DISTINCT tweet_id, match FROM runs WHERE entity_type = 'ORGANIZATION')
SELECT pe.match AS person, og.match AS organization, count(DISTINCT tweet_id) AS posts
FROM pe JOIN og USING (tweet_id) GROUP BY 1, 2
"""


def entity_cooccurrence_components(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """Connected components of people, organisations and places co-mentioned in one row.

    Each row links its nodes to its smallest node (a star, not all pairs),
    which connects the same components with one edge per mention.
    """
    ann = read_annotations(spark, data_dir, annotator).select("sentences")
    ann = ann.withColumn("row_key", F.monotonically_increasing_id())
    m = mention_runs(ann).where(F.col("entity_type").isin("PERSON", "ORGANIZATION", "LOCATION"))
    node = F.struct(F.col("entity_type"), F.col("match"))
    per_row = m.select("row_key", node.alias("node")).distinct()
    hub = per_row.groupBy("row_key").agg(F.min("node").alias("hub"))
    edges = per_row.join(hub, "row_key").select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(per_row.select("node"), edges)
    return labels.select(
        F.col("node.entity_type").alias("entity_type"),
        F.col("node.match").alias("match"),
        F.col("component.entity_type").alias("comp_type"),
        F.col("component.match").alias("comp_match"),
    )


# --- per author ---------------------------------------------------------------------

def user_entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names and mentions per author and entity type."""
    per_post = mentions(spark, data_dir).groupBy("tweet_id", "entity_type", "match").agg(F.count("*").alias("n"))
    authors = posts(spark, data_dir, "username").where(F.col("username").isNotNull())
    return (
        per_post.join(authors, "tweet_id")
        .groupBy("username", "entity_type")
        .agg(F.countDistinct("match").alias("distinct_entities"), F.sum("n").alias("mentions"))
    )


USER_ENTITY_PROFILE_SQL = _WITH_RUNS + """
SELECT p.username, r.entity_type, count(DISTINCT r.match) AS distinct_entities, count(*) AS mentions
FROM runs r JOIN posts p USING (tweet_id) WHERE p.username IS NOT NULL GROUP BY 1, 2
"""


def user_top_entities(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each author's k most mentioned people (ties by text)."""
    m = mentions(spark, data_dir).where(F.col("entity_type") == "PERSON")
    per_post = m.groupBy("tweet_id", "match").agg(F.count("*").alias("n"))
    authors = posts(spark, data_dir, "username").where(F.col("username").isNotNull())
    counts = per_post.join(authors, "tweet_id").groupBy("username", "match").agg(F.sum("n").alias("mentions"))
    ranked = top_k_per_group(counts, ["username"], [F.desc("mentions"), F.asc("match")], k, "match")
    return ranked.select("username", F.col("rank").cast("int"), "match", "mentions")


USER_TOP_ENTITIES_SQL = _WITH_RUNS + """,
c AS (SELECT p.username, r.match, count(*) AS mentions FROM runs r JOIN posts p USING (tweet_id)
      WHERE r.entity_type = 'PERSON' AND p.username IS NOT NULL GROUP BY 1, 2)
SELECT username, CAST(rank AS INT) AS rank, match, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY mentions DESC, match) AS rank FROM c)
WHERE rank <= 3
"""


def entity_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, in which post and by whom each person was first mentioned."""
    m = mentions(spark, data_dir).where(F.col("entity_type") == "PERSON").select("tweet_id", "match").distinct()
    p = posts(spark, data_dir, "event_time", "username")
    first = F.min(F.struct("event_time", "tweet_id", "username"))
    return (
        m.join(p, "tweet_id")
        .groupBy("match")
        .agg(first.alias("f"), F.count("*").alias("posts"))
        .select(
            "match",
            F.col("f.event_time").alias("first_seen"),
            F.col("f.tweet_id").alias("tweet_id"),
            F.col("f.username").alias("username"),
            "posts",
        )
    )


ENTITY_FIRST_SEEN_SQL = _WITH_RUNS + """,
j AS (SELECT DISTINCT r.match, p.tweet_id, p.event_time, p.username FROM runs r JOIN posts p USING (tweet_id)
      WHERE r.entity_type = 'PERSON')
SELECT match, min(event_time) AS first_seen, arg_min({'t': tweet_id, 'u': username}, (event_time, tweet_id)).t AS tweet_id,
       arg_min({'t': tweet_id, 'u': username}, (event_time, tweet_id)).u AS username, count(*) AS posts
FROM j GROUP BY match
"""


# --- sketches -----------------------------------------------------------------------

def approx_distinct_users_per_entity(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per person, by HyperLogLog++ (mergeable, fixed size)."""
    m = mentions(spark, data_dir).where(F.col("entity_type") == "PERSON")
    per_post = m.select("tweet_id", "match").distinct()
    authors = posts(spark, data_dir, "username").where(F.col("username").isNotNull())
    return (
        per_post.join(authors, "tweet_id")
        .groupBy("match")
        .agg(F.approx_count_distinct("username", rsd).alias("users"))
    )


APPROX_DISTINCT_USERS_PER_ENTITY_SQL = _WITH_RUNS + """
SELECT r.match, count(DISTINCT p.username) AS users FROM runs r JOIN posts p USING (tweet_id)
WHERE r.entity_type = 'PERSON' AND p.username IS NOT NULL GROUP BY 1
"""


def approx_top_entities(spark: SparkSession, data_dir: str, k: int = 20, tracked: int = 16384) -> DataFrame:
    """The k most mentioned people, from a frequent-items sketch of bounded size.

    Each task keeps a sketch of at most ``tracked`` items; sketches merge
    across tasks, so memory does not grow with the data.
    """
    m = mentions(spark, data_dir).where(F.col("entity_type") == "PERSON")
    top = m.agg(F.expr(f"approx_top_k(match, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.posexplode("top").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("match"),
        F.col("item.count").cast("bigint").alias("mentions"),
    )


# --- names ----------------------------------------------------------------------------

@F.pandas_udf(T.StringType())
def nfc_lower(texts: pd.Series) -> pd.Series:
    """Unicode NFC, then full lower-casing."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person-name variants: a name links to every name it contains word for word.

    Containment is found with an equi-join: every contiguous word run of a
    normalised name is matched against the set of normalised names, so no
    pair of names is ever compared directly.  Clusters are the connected
    components of these links, named by their smallest normalised text.
    """
    names = mentions(spark, data_dir).where(F.col("entity_type") == "PERSON").select("match").distinct()
    names = names.withColumn("norm", nfc_lower("match"))
    norms = names.select("norm").distinct()
    words = F.split(F.col("norm"), " ", -1)
    n = F.size(words)
    runs = norms.select(
        "norm",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), n),
                    lambda i: F.transform(
                        F.sequence(F.lit(0), n - i), lambda j: F.array_join(F.slice(words, j + 1, i), " ")
                    ),
                )
            )
        ).alias("part"),
    )
    links = runs.join(norms.withColumnRenamed("norm", "part"), "part").select(
        F.col("norm").alias("src"), F.col("part").alias("dst")
    )
    labels = connected_components(norms.withColumnRenamed("norm", "node"), links)
    return names.join(labels.withColumnRenamed("node", "norm"), "norm").select(
        "match", F.col("component").alias("cluster")
    )


# --- per post ---------------------------------------------------------------------------

def tweet_entity_summary(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """One row per annotation row with its mentions listed per entity type, in text order."""
    ann = read_annotations(spark, data_dir, annotator).select("tweet_id", "sentences")
    runs = F.expr(entity_runs_sql("sentences", None))
    cols = {
        "persons": "PERSON",
        "organizations": "ORGANIZATION",
        "locations": "LOCATION",
        "money": "MONEY",
        "dates": "DATE",
        "times": "TIME",
        "percents": "PERCENT",
    }
    with_runs = ann.select("tweet_id", runs.alias("runs"))

    def of_type(t):
        return F.transform(F.filter("runs", lambda r: r["entity_type"] == F.lit(t)), lambda r: r["match"])

    return with_runs.select("tweet_id", *[of_type(t).alias(name) for name, t in cols.items()])
