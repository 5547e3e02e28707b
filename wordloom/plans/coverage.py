"""Jobs that need every post annotated: one usable annotation each, and texts without people's names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import schemas
from wordloom.operators.annotate import annotate
from wordloom.operators.common import sql_str
from wordloom.plans.annotation import gazetteer_words, with_known_words
from wordloom.plans.annotation_checks import SECOND_ANNOTATOR, normalize_labels, with_problems
from wordloom.plans.io import save_and_reload
from wordloom.sources.tables import DEFAULT_ANNOTATOR, distinct_posts, read_table, read_tweets

# Outside annotators, the preferred one first, and the name that the library's own annotations carry.
ANNOTATORS = (DEFAULT_ANNOTATOR, SECOND_ANNOTATOR)
OWN = "own"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post with text.

    Annotating takes much time per byte, so the one shuffle by post keeps all its partitions;
    adaptive execution would merge them by size.  A second one by the same key would be optimized away.
    """
    texts = read_tweets(spark, data_dir).select("tweet_id", "text").where(F.col("text").rlike(r"(?U)\S"))
    return distinct_posts(texts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "tweet_id"), "text")


def complete_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable annotation for every post with text: ``tweet_id, annotator, sentences``.

    A post keeps the annotation of the first of :data:`ANNOTATORS` whose annotation
    passes all checks, with its edge labels in the older form that the pattern operators
    expect.  Only the other posts are annotated here.  The result is written to a table.
    """
    posts = _posts(spark, data_dir)
    outside = read_table(spark, data_dir, "tweet_annotations").select("tweet_id", "annotator", "sentences").where(F.col("annotator").isin(*ANNOTATORS))
    sound = with_problems(outside, posts).where(F.size("problems") == 0)
    place = F.array_position(F.lit(list(ANNOTATORS)), F.col("annotator"))
    best = sound.groupBy("tweet_id").agg(F.min_by(F.struct("annotator", "sentences"), place).alias("best"))
    kept = save_and_reload(spark, normalize_labels(best.select("tweet_id", "best.*")), "sound_annotations")

    rest = posts.join(kept.select("tweet_id"), "tweet_id", "left_anti")
    own = annotate(with_known_words(rest, gazetteer_words(spark, data_dir)), "text", "sentences", gazetteer="known")
    shape = schemas.TABLES["tweet_annotations"]["sentences"].dataType
    own = own.select("tweet_id", F.lit(OWN).alias("annotator"), F.col("sentences").cast(shape).alias("sentences"))
    return save_and_reload(spark, kept.unionByName(own), "complete_annotations")


# Stands for a masked name while handles are looked for, followed by a letter if the name ends in
# a letter, digit or underscore, as no handle starts after one, and by a dot if not.  Where the
# text itself has this character, an exclamation mark follows it meanwhile.
_MARK = "\ufdd0"
_HANDLE = r"(?<![\p{L}\p{Nd}_])@[A-Za-z0-9_]+"


def masked_text(text: str = "text", annotations: str = "sentences") -> Column:
    """``text`` with each run of PERSON tokens as ``[PERSON]`` and each other handle as ``[HANDLE]``.

    The tokens must rebuild the text up to its trailing white space; all other characters stay.
    """
    mark, person = sql_str(_MARK), "ner <=> 'PERSON'"

    def escaped(value: str) -> str:
        return f"replace(coalesce({value}, ''), {mark}, {sql_str(_MARK + '!')})"

    name = f"concat({mark}, if(t.word rlike {sql_str(r'[\p{L}\p{Nd}_]\z')}, 'a', '.'))"
    token = (
        f"if(t.{person}, concat(if(get(s.tokens, i - 1).{person}, '', {escaped('t.before')}), if(get(s.tokens, i + 1).{person}, '', {name})), "
        f"concat({escaped('t.before')}, {escaped('t.word')}))"
    )
    marked = F.expr(f"array_join(transform({annotations}, s -> array_join(transform(s.tokens, (t, i) -> {token}), '')), '')")
    covered = F.expr(f"aggregate({annotations}, 0, (n, s) -> n + aggregate(s.tokens, 0, (m, t) -> m + char_length(concat(coalesce(t.before, ''), coalesce(t.word, '')))))")
    masked = F.regexp_replace(F.regexp_replace(marked, _HANDLE, "[HANDLE]"), f"{_MARK}[a.]", "[PERSON]")
    return F.concat(F.replace(masked, F.lit(_MARK + "!"), F.lit(_MARK)), F.substr(F.col(text), covered + 1))


def masked_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's text without people's names and handles, written to an output table."""
    rows = complete_annotations(spark, data_dir).join(_posts(spark, data_dir), "tweet_id")
    return save_and_reload(spark, rows.select("tweet_id", masked_text().alias("text")), "masked_tweets")
