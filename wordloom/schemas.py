"""Declared schemas of the tables the jobs read.

Schemas are fixed before data flows; nothing is inferred.  Timestamps are
declared as ``timestamp``: the files store zone-less microseconds, and reading
them under this type takes them as UTC instants.
"""

from pyspark.sql import types as T

# The closed set of entity types the extraction operators accept.
ENTITY_TYPES = ("PERSON", "LOCATION", "ORGANIZATION", "MONEY", "PERCENT", "DATE", "TIME")

TOKEN = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("ner", T.StringType()),
    ]
)

EDGE = T.StructType(
    [
        T.StructField("gov", T.IntegerType()),
        T.StructField("dep", T.IntegerType()),
        T.StructField("rel", T.StringType()),
    ]
)

SENTENCE = T.StructType(
    [
        T.StructField("tokens", T.ArrayType(TOKEN)),
        T.StructField("edges", T.ArrayType(EDGE)),
    ]
)

# The nested annotation column shared by the annotators and the matchers:
# one element per sentence, tokens in order, edges between 0-based positions.
ANNOTATIONS = T.ArrayType(SENTENCE)

TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("reply_to_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

TWEET_ANNOTATIONS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("annotated_at", T.TimestampType()),
        T.StructField("sentences", ANNOTATIONS),
    ]
)

DICTIONARY_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("xml", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

EXTRACTION_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("operator", T.StringType()),
        T.StructField("entity_type", T.StringType()),
        T.StructField("grouped", T.StringType()),
        T.StructField("argument", T.StringType()),
        T.StructField("dictionary_path", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TABLES = {
    "tweets": TWEETS,
    "tweet_annotations": TWEET_ANNOTATIONS,
    "dictionary_files": DICTIONARY_FILES,
    "extraction_rules": EXTRACTION_RULES,
}
