"""Dictionary jobs: reading, checking and merging uploads, and matching posts.

The ``*_SQL`` constants state results for DuckDB.  DuckDB has no XML reader,
so they take the entries of a file with regular expressions; that is exact
for the uploaded files these tests use (entries without nested markup or
character references other than the five named escapes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.names import plain_name
from wordloom.operators.dictionary_match import keyed_entries, match_dictionary
from wordloom.operators.entities import entity_runs_sql, mention_runs
from wordloom.plans.annotation_checks import with_problems
from wordloom.plans.io import save_and_reload, write_table
from wordloom.session import fresh_dir, work_dir
from wordloom.sources import dictionary as D
from wordloom.sources.tables import distinct_posts, read_annotations, read_table, read_tweets

PEOPLE_PATH = "dicts/people.xml"
LARGE_PEOPLE_PATH = "dicts/people_large.xml"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dictionary_files")


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable entry of every upload."""
    return D.read_dictionary(_files(spark, data_dir))


def validate_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per schema breach found in an upload."""
    return D.validate_dictionary(_files(spark, data_dir))


def latest_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current upload of each path and whether it is malformed."""
    latest = D.latest_uploads(_files(spark, data_dir))
    return D.parsed_files(latest).select("path", "file_id", "uploaded_at", F.col("parsed.malformed").alias("malformed"))


def merged_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (entity_type, entry) over the current uploads, with paths and occurrences."""
    files = D.latest_uploads(_files(spark, data_dir))
    entries = D.read_dictionary(files).join(files.select("file_id", "path"), "file_id")
    return entries.groupBy("entity_type", "entry").agg(
        F.countDistinct("path").alias("paths"), F.count("*").alias("occurrences")
    )


def dictionary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged dictionary as one XML file in the work folder, and read it back from its path."""
    path = f"{work_dir(spark)}/dictionary.xml"
    D.write_dictionary_file(merged_dictionary(spark, data_dir), path)
    return D.read_dictionary_file(spark, path).select("entity_type", "entry")


def dictionary_upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that the latest upload of each path added or dropped, with the posts that hold them."""
    files = _files(spark, data_dir)
    newest = Window.partitionBy("path").orderBy(F.desc("uploaded_at"), F.desc("file_id"))
    recent = files.select("path", "file_id", F.row_number().over(newest).alias("age"), F.count("*").over(Window.partitionBy("path")).alias("uploads"))
    recent = recent.where("age <= 2 AND uploads >= 2")
    entries = D.read_dictionary(files.join(recent.select("file_id"), "file_id", "left_semi")).join(recent, "file_id")
    held = entries.groupBy("path", "entity_type", "entry").agg(F.min("age").alias("newest"), F.max("age").alias("oldest"))
    changes = held.where("newest = oldest").select("path", "entity_type", "entry", F.when(F.col("newest") == 1, "added").otherwise("dropped").alias("change")).checkpoint()
    texts = changes.select("entry").distinct().withColumn("entry_idx", F.lit(0))
    posts = distinct_posts(read_tweets(spark, data_dir).select("tweet_id", "text"))
    hits = match_dictionary(posts, texts).groupBy(F.col("match").alias("entry")).agg(F.count("*").alias("posts"))
    return changes.join(hits, "entry", "left").select("path", "entity_type", "entry", "change", F.coalesce("posts", F.lit(0)).alias("posts"))


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, organisations and places that annotated posts mention but no current dictionary holds.

    Names are compared without regard to case, spacing or how accents are encoded.
    """
    mentions = mention_runs(read_annotations(spark, data_dir).select("tweet_id", "sentences")).where("entity_type IN ('PERSON', 'ORGANIZATION', 'LOCATION')")
    # Names are normalised once for each spelling, not for each mention.
    spellings = mentions.groupBy("entity_type", F.col("match").alias("spelling")).agg(F.count("*").alias("n")).withColumn("name", plain_name("spelling"))
    known = merged_dictionary(spark, data_dir).select("entity_type", plain_name("entry").alias("name")).distinct()
    missing = spellings.join(known, ["entity_type", "name"], "left_anti").checkpoint()
    usual = F.min_by("spelling", F.struct(-F.col("n"), "spelling"))
    names = missing.groupBy("entity_type", "name").agg(usual.alias("spelling"), F.sum("n").alias("mentions"))
    held = mentions.select("entity_type", F.col("match").alias("spelling"), "tweet_id").distinct().join(missing.select("entity_type", "spelling", "name"), ["entity_type", "spelling"])
    posts = held.groupBy("entity_type", "name").agg(F.countDistinct("tweet_id").alias("posts"))
    return names.join(posts, ["entity_type", "name"]).select("entity_type", "name", "spelling", "mentions", "posts")


def confirmed_hits(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Per entry found in a text: how many posts hold it, and how many name it as a mention of its type.

    ``posts`` has ``text`` and ``sentences``, a row per post; ``entries`` has distinct
    ``entity_type, entry``.  A mention confirms an entry whose words it holds side by side,
    so an entry inside a longer word is a hit without being confirmed.
    """
    runs = F.transform(F.expr(entity_runs_sql("sentences")), lambda r: F.struct(r.entity_type.alias("entity_type"), F.concat(F.lit(" "), r.match, F.lit(" ")).alias("words")))
    hits = match_dictionary(posts.select("text", runs.alias("mentions")), entries.select("entry", F.lit(0).alias("entry_idx")).distinct())
    words = F.concat(F.lit(" "), F.regexp_replace("entry", r"(?U)\s+", " "), F.lit(" "))
    typed = hits.select("mentions", F.col("match").alias("entry")).join(entries.select("entity_type", "entry", words.alias("entry_words")), "entry")
    confirmed = F.exists("mentions", lambda m: (m.entity_type == F.col("entity_type")) & F.contains(m.words, F.col("entry_words")))
    counts = typed.groupBy("entity_type", "entry").agg(F.count("*").alias("posts"), F.count_if(confirmed).alias("confirmed"))
    return counts.withColumn("share", F.col("confirmed") / F.col("posts"))


def dictionary_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each dictionary entry that posts hold is tagged there as what the dictionary says it is.

    Posts whose annotation does not rebuild their text are left out.
    """
    texts = distinct_posts(read_tweets(spark, data_dir).select("tweet_id", "text"), "text")
    rows = with_problems(read_annotations(spark, data_dir).select("tweet_id", "sentences"), texts)
    rows = rows.where("NOT arrays_overlap(problems, array('no_post', 'text_mismatch'))")
    entries = save_and_reload(spark, merged_dictionary(spark, data_dir).select("entity_type", "entry"), "merged_dictionary")
    return confirmed_hits(distinct_posts(rows, "text", "sentences"), entries)


# --- matching posts -------------------------------------------------------------------

def dictionary_entries(spark: SparkSession, data_dir: str, path: str, entity_type: str) -> DataFrame:
    """Entries of one type from the current upload of ``path``, saved with their match keys."""
    return save_and_reload(spark, keyed_entries(D.load_dictionary(_files(spark, data_dir), path, entity_type)), "dictionary_entries")


def match_posts(tweets: DataFrame, entries: DataFrame) -> DataFrame:
    """tweet_id, entry_idx, match for every delivered row and contained entry."""
    return match_dictionary(tweets.select("tweet_id", "text"), entries, "text").select("tweet_id", "entry_idx", "match")


def dictionary_matches(spark: SparkSession, data_dir: str, path: str = PEOPLE_PATH, entity_type: str = "PERSON") -> DataFrame:
    """Every dictionary entry contained in each delivered post, written to an output table."""
    entries = dictionary_entries(spark, data_dir, path, entity_type)
    out = match_posts(read_tweets(spark, data_dir), entries)
    return save_and_reload(spark, out, "dictionary_matches")


def dictionary_matches_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """The large person dictionary (about fifty thousand entries) against all delivered posts."""
    return dictionary_matches(spark, data_dir, LARGE_PEOPLE_PATH, "PERSON")


def upsert_matches(spark: SparkSession, batch: DataFrame, entries: DataFrame, table_path: str, version: int) -> str:
    """Merge one batch of delivered posts into the match table keyed by (tweet_id, entry_idx).

    The table is kept as numbered snapshots under ``table_path``.  A new
    snapshot holds the previous rows of posts not in the batch plus the
    batch's rows, so a post delivered again replaces its rows instead of
    adding to them.  Returns the new snapshot's path.
    """
    posts = distinct_posts(batch.select("tweet_id", "text"))
    new_rows = match_posts(posts, entries)
    target = f"{table_path}/v{version:06d}"
    if version > 0:
        previous = spark.read.parquet(f"{table_path}/v{version - 1:06d}")
        kept = previous.join(posts.select("tweet_id"), "tweet_id", "left_anti")
        new_rows = kept.unionByName(new_rows)
    write_table(new_rows, target)
    return target


def dictionary_matches_upsert(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Keyed match table fed in arrival-order batches; redelivered posts update their rows."""
    entries = dictionary_entries(spark, data_dir, PEOPLE_PATH, "PERSON")
    tweets = read_tweets(spark, data_dir)
    bounds = tweets.agg(F.min("arrival_time"), F.max("arrival_time")).first()
    table = fresh_dir(spark, "dictionary_matches_upsert")
    if bounds[0] is None:
        return spark.createDataFrame([], "tweet_id bigint, entry_idx int, match string")
    lo, hi = bounds[0].timestamp(), bounds[1].timestamp()
    width = (hi - lo) / batches or 1.0
    batch_no = F.least(F.floor((F.unix_micros("arrival_time") / 1e6 - lo) / width), F.lit(batches - 1))
    tagged = tweets.withColumn("batch", batch_no)
    last = None
    for k in range(batches):
        last = upsert_matches(spark, tagged.where(F.col("batch") == k), entries, table, k)
    return spark.read.parquet(last)


# DuckDB: PERSON entries of the current upload of dicts/people.xml.
PEOPLE_ENTRIES_SQL = """
cur AS (SELECT xml FROM dictionary_files WHERE path = 'dicts/people.xml'
        ORDER BY uploaded_at DESC, file_id DESC LIMIT 1),
blk AS (SELECT unnest(regexp_extract_all(xml, '(?s)<entity\\s+id="([^"]*)"\\s*>(.*?)</entity>', 0)) AS b FROM cur),
pb AS (SELECT b FROM blk WHERE upper(regexp_extract(b, 'id="([^"]*)"', 1)) = 'PERSON'),
raw AS (SELECT unnest(regexp_extract_all(b, '(?s)<entry>(.*?)</entry>', 1)) AS e FROM pb),
ent AS (SELECT DISTINCT regexp_replace(replace(replace(replace(replace(replace(e, '&lt;', '<'), '&gt;', '>'),
               '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\\s+|\\s+$', '', 'g') AS entry FROM raw),
entries AS (SELECT entry FROM ent WHERE entry <> '')
"""


def dictionary_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts containing each entry, per entry string and post language."""
    entries = dictionary_entries(spark, data_dir, PEOPLE_PATH, "PERSON")
    posts = distinct_posts(read_tweets(spark, data_dir).select("tweet_id", "text", "lang"))
    hits = match_dictionary(posts, entries, "text").select("tweet_id", "lang", "match").distinct()
    return hits.groupBy("match", "lang").agg(F.count("*").alias("posts"))


DICTIONARY_HIT_COUNTS_SQL = "WITH " + PEOPLE_ENTRIES_SQL + """,
p AS (SELECT DISTINCT tweet_id, text, lang FROM tweets WHERE text IS NOT NULL)
SELECT entries.entry AS match, p.lang, count(DISTINCT p.tweet_id) AS posts
FROM p JOIN entries ON contains(p.text, entries.entry) GROUP BY 1, 2
"""


def dictionary_coverage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, posts naming at least one dictionary person, and the share."""
    entries = dictionary_entries(spark, data_dir, PEOPLE_PATH, "PERSON")
    posts = distinct_posts(read_tweets(spark, data_dir).select("tweet_id", "username", "text")).where(
        F.col("username").isNotNull()
    )
    matched = match_dictionary(posts.select("tweet_id", "text"), entries, "text").select("tweet_id").distinct()
    flagged = posts.join(matched.withColumn("hit", F.lit(1)), "tweet_id", "left")
    return flagged.groupBy("username").agg(
        F.count("*").alias("posts"), F.count("hit").alias("matched")
    ).withColumn("share", F.col("matched") / F.col("posts"))


DICTIONARY_COVERAGE_BY_USER_SQL = "WITH " + PEOPLE_ENTRIES_SQL + """,
p AS (SELECT DISTINCT tweet_id, username, text FROM tweets WHERE username IS NOT NULL),
m AS (SELECT DISTINCT p.tweet_id FROM p JOIN entries ON contains(p.text, entries.entry))
SELECT username, count(*) AS posts, count(m.tweet_id) AS matched, count(m.tweet_id) / count(*) AS share
FROM p LEFT JOIN m USING (tweet_id) GROUP BY username
"""
