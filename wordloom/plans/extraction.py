"""Extraction queries over the outside annotations of posts.

Each job reads ``tweet_annotations`` rows of one annotator (every row counts),
applies one extraction operator and returns rows keyed by post, sentence and
token position.  Sentence and token positions are 0-based.

The ``*_SQL`` constants state the same results relationally for DuckDB over
the tables registered as views; the tests compare both engines on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.sql import register_dictionary, register_entity_functions, register_sql
from wordloom.operators.common import check_entity_type
from wordloom.operators.entities import find_entities
from wordloom.operators.graph_pattern import match_dependency_pattern, relations_by_pattern as _relations_by_pattern
from wordloom.operators.relations import relations_by_verb as _relations_by_verb
from wordloom.operators.token_pattern import match_token_pattern
from wordloom.plans.io import save_and_reload
from wordloom.sources.dictionary import load_dictionary
from wordloom.sources.tables import DEFAULT_ANNOTATOR, read_annotations, read_table, read_tweets

# --- shared DuckDB building blocks ------------------------------------------

# Sentences, tokens and in-range edges of one annotator's rows; rk tells input
# rows apart even when a row is repeated.
ANNOTATION_ROWS_SQL = """
a AS (SELECT row_number() OVER () AS rk, tweet_id, sentences
      FROM tweet_annotations WHERE annotator = 'tagger-a/3.2'),
s AS (SELECT rk, tweet_id, generate_subscripts(sentences, 1) - 1 AS sentence_idx,
             unnest(sentences) AS sent FROM a),
tok AS (SELECT rk, tweet_id, sentence_idx, generate_subscripts(sent.tokens, 1) - 1 AS token_idx,
               unnest(sent.tokens) AS t FROM s),
ed AS (SELECT rk, tweet_id, sentence_idx, len(sent.tokens) AS n, unnest(sent.edges) AS e FROM s),
edges AS (SELECT rk, tweet_id, sentence_idx, e.gov AS gov, e.dep AS dep, e.rel AS rel FROM ed
          WHERE e.gov >= 0 AND e.gov < n AND e.dep >= 0 AND e.dep < n)
"""

SEVEN_TYPES_SQL = "('PERSON','LOCATION','ORGANIZATION','MONEY','PERCENT','DATE','TIME')"

# Maximal runs of one entity type among the seven, per sentence.
MENTION_RUNS_SQL = (
    ANNOTATION_ROWS_SQL
    + """,
fl AS (SELECT *, CASE WHEN t.ner IN """
    + SEVEN_TYPES_SQL
    + """ AND t.ner IS DISTINCT FROM lag(t.ner) OVER w THEN 1 ELSE 0 END AS st
       FROM tok WINDOW w AS (PARTITION BY rk, sentence_idx ORDER BY token_idx)),
gr AS (SELECT *, sum(st) OVER (PARTITION BY rk, sentence_idx ORDER BY token_idx) AS run FROM fl),
runs AS (SELECT rk, tweet_id, sentence_idx, min(token_idx) AS start_token, max(token_idx) AS end_token,
                any_value(t.ner) AS entity_type, string_agg(t.word, ' ' ORDER BY token_idx) AS match
         FROM gr WHERE t.ner IN """
    + SEVEN_TYPES_SQL
    + """ GROUP BY rk, tweet_id, sentence_idx, run)
"""
)


def _annotations(spark: SparkSession, data_dir: str, annotator: str) -> DataFrame:
    return read_annotations(spark, data_dir, annotator).select("tweet_id", "sentences")


# --- entity tokens and runs ---------------------------------------------------

ENTITY_MENTIONS_SQL = (
    "WITH "
    + ANNOTATION_ROWS_SQL
    + """
SELECT tweet_id, CAST(sentence_idx AS INT) AS sentence_idx, CAST(token_idx AS INT) AS token_idx, t.word AS match
FROM tok WHERE t.ner = 'PERSON'
"""
)


def entity_mentions(spark: SparkSession, data_dir: str, entity_type: str = "PERSON", annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """One row per token tagged ``entity_type``, written to an output table."""
    etype = check_entity_type(entity_type)
    df = find_entities(_annotations(spark, data_dir, annotator), etype)
    out = df.select("tweet_id", "sentence_idx", "token_idx", "match")
    return save_and_reload(spark, out, "entity_mentions")


ENTITY_MENTIONS_GROUPED_SQL = (
    "WITH "
    + ANNOTATION_ROWS_SQL
    + """,
fl AS (SELECT *, CASE WHEN t.ner = 'PERSON' AND t.ner IS DISTINCT FROM lag(t.ner) OVER w THEN 1 ELSE 0 END AS st
       FROM tok WINDOW w AS (PARTITION BY rk, sentence_idx ORDER BY token_idx)),
gr AS (SELECT *, sum(st) OVER (PARTITION BY rk, sentence_idx ORDER BY token_idx) AS run FROM fl)
SELECT tweet_id, CAST(sentence_idx AS INT) AS sentence_idx, CAST(min(token_idx) AS INT) AS start_token,
       CAST(max(token_idx) AS INT) AS end_token, string_agg(t.word, ' ' ORDER BY token_idx) AS match
FROM gr WHERE t.ner = 'PERSON' GROUP BY rk, tweet_id, sentence_idx, run
"""
)


def entity_mentions_grouped(spark: SparkSession, data_dir: str, entity_type: str = "PERSON", annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """One row per maximal run of adjacent tokens of one type, words joined by one space."""
    etype = check_entity_type(entity_type)
    df = find_entities(_annotations(spark, data_dir, annotator), etype, group=True)
    return df.select("tweet_id", "sentence_idx", "start_token", "end_token", "match")


# --- token patterns -----------------------------------------------------------

DONATION_PATTERN = "([ner:PERSON]+) [lemma:donate] ([ner:MONEY]+)"


def token_pattern_matches(spark: SparkSession, data_dir: str, pattern: str = DONATION_PATTERN, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """Leftmost, non-overlapping matches of a token pattern, with its groups."""
    df = match_token_pattern(_annotations(spark, data_dir, annotator), pattern)
    groups = [c for c in df.columns if c.startswith("groupNum")]
    return df.select("tweet_id", "sentence_idx", "start_token", "end_token", "match", *groups)


PLACE_AFTER_VERB_PATTERN = "[lemma:/die|visit/] [tag:IN]? ([ner:LOCATION]{1,3})"


def token_pattern_quantifiers(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """The place (up to three LOCATION tokens) after a verb of dying or visiting."""
    return token_pattern_matches(spark, data_dir, PLACE_AFTER_VERB_PATTERN, annotator)


HASHTAG_PATTERN = "(/#[a-z]+/)"


def token_pattern_word_regex(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """Each lower-case hashtag token, found by a regex on the word."""
    df = match_token_pattern(_annotations(spark, data_dir, annotator), HASHTAG_PATTERN)
    return df.select("tweet_id", "sentence_idx", F.col("start_token").alias("token_idx"), "match", "groupNum1")


TOKEN_PATTERN_WORD_REGEX_SQL = (
    "WITH "
    + ANNOTATION_ROWS_SQL
    + """
SELECT tweet_id, CAST(sentence_idx AS INT) AS sentence_idx, CAST(token_idx AS INT) AS token_idx,
       t.word AS match, t.word AS groupNum1
FROM tok WHERE regexp_full_match(t.word, '#[a-z]+')
"""
)


# --- dependency-graph patterns ----------------------------------------------

DEATH_SUBJECT_PATTERN = "{lemma:die} >/.*subj/=reln {}=victim"


def dependency_pattern_matches(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """Subjects of a verb of dying, with the relation name."""
    df = match_dependency_pattern(_annotations(spark, data_dir, annotator), DEATH_SUBJECT_PATTERN)
    return df.select(
        "tweet_id", "sentence_idx", F.col("match_token").alias("verb_token"), "victim_token", "match", "reln", "victim"
    )


DEPENDENCY_PATTERN_MATCHES_SQL = (
    "WITH "
    + ANNOTATION_ROWS_SQL
    + """
SELECT e.tweet_id, CAST(e.sentence_idx AS INT) AS sentence_idx, e.gov AS verb_token, e.dep AS victim_token,
       v.t.word AS match, e.rel AS reln, d.t.word AS victim
FROM edges e
JOIN tok v ON v.rk = e.rk AND v.sentence_idx = e.sentence_idx AND v.token_idx = e.gov
JOIN tok d ON d.rk = e.rk AND d.sentence_idx = e.sentence_idx AND d.token_idx = e.dep
WHERE v.t.lemma = 'die' AND regexp_full_match(e.rel, '.*subj')
"""
)

GIVE_ALTERNATIVES_PATTERN = "{lemma:give} [>iobj=rel {}=thing | >dobj=rel {}=thing]"


def dependency_pattern_alternatives(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """The indirect or direct object of 'give', in one pattern with alternatives."""
    df = match_dependency_pattern(_annotations(spark, data_dir, annotator), GIVE_ALTERNATIVES_PATTERN)
    return df.select(
        "tweet_id", "sentence_idx", F.col("match_token").alias("verb_token"), "thing_token", "rel", "match", "thing"
    )


DEPENDENCY_PATTERN_ALTERNATIVES_SQL = (
    "WITH "
    + ANNOTATION_ROWS_SQL
    + """
SELECT e.tweet_id, CAST(e.sentence_idx AS INT) AS sentence_idx, e.gov AS verb_token, e.dep AS thing_token,
       e.rel AS rel, v.t.word AS match, d.t.word AS thing
FROM edges e
JOIN tok v ON v.rk = e.rk AND v.sentence_idx = e.sentence_idx AND v.token_idx = e.gov
JOIN tok d ON d.rk = e.rk AND d.sentence_idx = e.sentence_idx AND d.token_idx = e.dep
WHERE v.t.lemma = 'give' AND e.rel IN ('iobj', 'dobj')
"""
)

GIVER_WITHOUT_RECIPIENT_PATTERN = "{lemma:donate} >/nsubj|agent/ {}=giver !>/prep_to/ {}"


def dependency_pattern_negation(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """Donation verbs with a giver and no ``prep_to`` recipient."""
    df = match_dependency_pattern(_annotations(spark, data_dir, annotator), GIVER_WITHOUT_RECIPIENT_PATTERN)
    return df.select("tweet_id", "sentence_idx", F.col("match_token").alias("verb_token"), "giver_token", "match", "giver")


DEPENDENCY_PATTERN_NEGATION_SQL = (
    "WITH "
    + ANNOTATION_ROWS_SQL
    + """
SELECT e.tweet_id, CAST(e.sentence_idx AS INT) AS sentence_idx, e.gov AS verb_token, e.dep AS giver_token,
       v.t.word AS match, d.t.word AS giver
FROM edges e
JOIN tok v ON v.rk = e.rk AND v.sentence_idx = e.sentence_idx AND v.token_idx = e.gov
JOIN tok d ON d.rk = e.rk AND d.sentence_idx = e.sentence_idx AND d.token_idx = e.dep
WHERE v.t.lemma = 'donate' AND e.rel IN ('nsubj', 'agent')
  AND NOT EXISTS (SELECT 1 FROM edges x WHERE x.rk = e.rk AND x.sentence_idx = e.sentence_idx
                  AND x.gov = e.gov AND x.rel = 'prep_to')
"""
)

SAY_REACHES_PERSON_PATTERN = "{lemma:say} >> {ner:PERSON}=who"


def dependency_pattern_transitive(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """PERSON tokens reachable from a 'say' verb by a path of one or more edges."""
    df = match_dependency_pattern(_annotations(spark, data_dir, annotator), SAY_REACHES_PERSON_PATTERN)
    return df.select("tweet_id", "sentence_idx", F.col("match_token").alias("verb_token"), "who_token", "match", "who")


DEPENDENCY_PATTERN_TRANSITIVE_SQL = (
    "WITH RECURSIVE "
    + ANNOTATION_ROWS_SQL
    + """,
reach AS (
  SELECT e.rk, e.tweet_id, e.sentence_idx, e.gov AS src, e.dep AS dst FROM edges e
  JOIN tok v ON v.rk = e.rk AND v.sentence_idx = e.sentence_idx AND v.token_idx = e.gov
  WHERE v.t.lemma = 'say'
  UNION
  SELECT r.rk, r.tweet_id, r.sentence_idx, r.src, e.dep FROM reach r
  JOIN edges e ON e.rk = r.rk AND e.sentence_idx = r.sentence_idx AND e.gov = r.dst)
SELECT DISTINCT r.tweet_id, CAST(r.sentence_idx AS INT) AS sentence_idx, r.src AS verb_token, r.dst AS who_token,
       v.t.word AS match, d.t.word AS who
FROM reach r
JOIN tok v ON v.rk = r.rk AND v.sentence_idx = r.sentence_idx AND v.token_idx = r.src
JOIN tok d ON d.rk = r.rk AND d.sentence_idx = r.sentence_idx AND d.token_idx = r.dst
WHERE d.t.ner = 'PERSON' AND r.src <> r.dst
"""
)


# --- relations -------------------------------------------------------------------

DONATION_RELATION_PATTERN = "{lemma:donate}=verb ?>/nsubj|agent/ {}=subject >/dobj|nsubjpass/ {}=object"


def relations_by_pattern(spark: SparkSession, data_dir: str, pattern: str = DONATION_RELATION_PATTERN, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """Subject, object and verb words of every binding, without de-duplication."""
    df = _relations_by_pattern(_annotations(spark, data_dir, annotator), pattern)
    return df.select("tweet_id", "sentence_idx", "subject", "object", "verb")


RELATIONS_BY_PATTERN_SQL = (
    "WITH "
    + ANNOTATION_ROWS_SQL
    + """,
obj AS (SELECT e.* FROM edges e JOIN tok v ON v.rk = e.rk AND v.sentence_idx = e.sentence_idx AND v.token_idx = e.gov
        WHERE v.t.lemma = 'donate' AND e.rel IN ('dobj', 'nsubjpass')),
subj AS (SELECT e.* FROM edges e WHERE e.rel IN ('nsubj', 'agent'))
SELECT o.tweet_id, CAST(o.sentence_idx AS INT) AS sentence_idx, ds.t.word AS subject, dobj.t.word AS object, v.t.word AS verb
FROM obj o
JOIN tok v ON v.rk = o.rk AND v.sentence_idx = o.sentence_idx AND v.token_idx = o.gov
JOIN tok dobj ON dobj.rk = o.rk AND dobj.sentence_idx = o.sentence_idx AND dobj.token_idx = o.dep
LEFT JOIN subj su ON su.rk = o.rk AND su.sentence_idx = o.sentence_idx AND su.gov = o.gov
LEFT JOIN tok ds ON ds.rk = su.rk AND ds.sentence_idx = su.sentence_idx AND ds.token_idx = su.dep
"""
)


def relations_by_verb(spark: SparkSession, data_dir: str, verb: str = "say", annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """Distinct (subject, object, verb) triples of one verb lemma per annotation row."""
    df = _relations_by_verb(_annotations(spark, data_dir, annotator), verb)
    return df.select("tweet_id", "subject", "object", "verb")


def _verb_triples_duckdb(verbs: str) -> str:
    return (
        ANNOTATION_ROWS_SQL
        + """,
verbs AS (SELECT rk, tweet_id, sentence_idx, token_idx, t.word AS word, t.lemma AS lemma FROM tok WHERE t.lemma IN """
        + verbs
        + """),
subs AS (SELECT v.rk, v.sentence_idx, v.token_idx, d.t.word AS w FROM verbs v
         JOIN edges e ON e.rk = v.rk AND e.sentence_idx = v.sentence_idx AND e.gov = v.token_idx AND e.rel IN ('nsubj','agent','xsubj')
         JOIN tok d ON d.rk = e.rk AND d.sentence_idx = e.sentence_idx AND d.token_idx = e.dep),
objs AS (SELECT v.rk, v.sentence_idx, v.token_idx, d.t.word AS w FROM verbs v
         JOIN edges e ON e.rk = v.rk AND e.sentence_idx = v.sentence_idx AND e.gov = v.token_idx AND e.rel IN ('dobj','iobj','nsubjpass')
         JOIN tok d ON d.rk = e.rk AND d.sentence_idx = e.sentence_idx AND d.token_idx = e.dep),
sides AS (SELECT v.*, (SELECT count(*) FROM subs x WHERE x.rk = v.rk AND x.sentence_idx = v.sentence_idx AND x.token_idx = v.token_idx) AS ns,
                      (SELECT count(*) FROM objs x WHERE x.rk = v.rk AND x.sentence_idx = v.sentence_idx AND x.token_idx = v.token_idx) AS no
          FROM verbs v),
triples AS (
  SELECT v.rk, v.tweet_id, v.lemma, su.w AS subject, ob.w AS object, v.word AS verb FROM sides v
  JOIN subs su ON su.rk = v.rk AND su.sentence_idx = v.sentence_idx AND su.token_idx = v.token_idx
  JOIN objs ob ON ob.rk = v.rk AND ob.sentence_idx = v.sentence_idx AND ob.token_idx = v.token_idx
  UNION ALL
  SELECT v.rk, v.tweet_id, v.lemma, su.w, NULL, v.word FROM sides v
  JOIN subs su ON su.rk = v.rk AND su.sentence_idx = v.sentence_idx AND su.token_idx = v.token_idx WHERE v.no = 0
  UNION ALL
  SELECT v.rk, v.tweet_id, v.lemma, NULL, ob.w, v.word FROM sides v
  JOIN objs ob ON ob.rk = v.rk AND ob.sentence_idx = v.sentence_idx AND ob.token_idx = v.token_idx WHERE v.ns = 0)
"""
    )


RELATIONS_BY_VERB_SQL = (
    "WITH "
    + _verb_triples_duckdb("('say')")
    + """
SELECT tweet_id, subject, object, verb
FROM (SELECT DISTINCT rk, tweet_id, subject, object, verb FROM triples)
"""
)


# --- SQL surface ----------------------------------------------------------------------

DONOR_PATTERN = "{lemma:donate}=verb ?>/nsubj|agent/ {}=subject >/dobj|nsubjpass/ {}=object"


def register_extraction_functions(spark: SparkSession, organizations: DataFrame) -> None:
    """Make every extraction operator callable from SQL text.

    ``find_entities`` and ``find_entity_runs`` take an entity type; the others have their
    pattern, verb or dictionary built in: ``match_organizations(text)``,
    ``match_donations``, ``match_deaths``, ``relate_donations`` and ``relate_statements``.
    """
    register_entity_functions(spark)
    register_dictionary(spark, "match_organizations", organizations)
    register_sql(spark, "match_donations", "match_token_pattern", DONATION_PATTERN)
    register_sql(spark, "match_deaths", "match_dependency_pattern", "{lemma:die} >/nsubj/ {}=victim")
    register_sql(spark, "relate_donations", "relations_by_pattern", DONOR_PATTERN)
    register_sql(spark, "relate_statements", "relations_by_verb", "say")


def organization_entries(spark: SparkSession, data_dir: str, path: str = "dicts/orgs.xml") -> DataFrame:
    return load_dictionary(read_table(spark, data_dir, "dictionary_files"), path, "ORGANIZATION")


def sql_extraction_functions(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """All operators registered for SQL, and MONEY runs found through ``find_entity_runs``."""
    register_extraction_functions(spark, organization_entries(spark, data_dir))
    return spark.sql(
        "SELECT a.tweet_id, m.sentence_idx, m.start_token, m.end_token, m.match "
        "FROM {annotations} a, LATERAL find_entity_runs('MONEY', a.sentences) m",
        annotations=_annotations(spark, data_dir, annotator),
    )


def sql_donation_organizations(spark: SparkSession, data_dir: str, annotator: str = DEFAULT_ANNOTATOR) -> DataFrame:
    """Posts that name a known organisation and report a donation, per organisation and giver, in one SQL statement."""
    register_extraction_functions(spark, organization_entries(spark, data_dir))
    return spark.sql(
        """
        WITH named AS (
          SELECT DISTINCT t.tweet_id, m.match
          FROM (SELECT tweet_id, any_value(text) AS text FROM {tweets} GROUP BY tweet_id) t, LATERAL match_organizations(t.text) m),
        given AS (SELECT DISTINCT a.tweet_id, r.subject FROM {annotations} a, LATERAL relate_donations(a.sentences) r)
        SELECT match, subject, count(*) AS posts FROM named JOIN given USING (tweet_id) GROUP BY match, subject
        """,
        tweets=read_tweets(spark, data_dir).select("tweet_id", "text"),
        annotations=_annotations(spark, data_dir, annotator),
    )


SQL_EXTRACTION_FUNCTIONS_SQL = ENTITY_MENTIONS_GROUPED_SQL.replace("'PERSON'", "'MONEY'")
