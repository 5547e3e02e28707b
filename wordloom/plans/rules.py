"""The extraction-rule registry: current versions, checks, application and refresh.

``extraction_rules`` holds one row per saved version of a rule, as typed by
users.  The registry is metadata (one row per rule version), so checking the
arguments of the current rules happens on the driver with the same argument
checks the operators use; the extraction itself runs as Spark jobs over the
posts and annotations.

Each version of a rule writes its rows to a folder of its own, which one row of
the manifest then names.  Readers take the latest version that the manifest has
for each rule, so a new version replaces the earlier output for every reader,
also when it finds nothing, and a run that fails half-way changes nothing.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wordloom.operators.common import check_entity_type
from wordloom.operators.dictionary_match import match_dictionary
from wordloom.operators.entities import find_entities
from wordloom.operators.graph_pattern import match_dependency_pattern, parse_graph_pattern, relations_by_pattern
from wordloom.operators.relations import relations_by_verb
from wordloom.operators.token_pattern import PatternError, compile_token_pattern, match_token_pattern, validate_regexes
from wordloom.plans.dictionaries import dictionary_entries
from wordloom.plans.io import write_table
from wordloom.session import fresh_dir
from wordloom.sources import dictionary as D
from wordloom.sources.tables import read_annotations, read_table, read_tweets

OPERATORS = (
    "find_entities",
    "match_dictionary",
    "match_token_pattern",
    "match_dependency_pattern",
    "relations_by_pattern",
    "relations_by_verb",
)
_NUMBER = re.compile(r"^\s*[-+]?\d+([.,]\d+)?\s*$")


def current_rules(rules: DataFrame) -> DataFrame:
    """One row per rule_id: its highest version, all columns unchanged."""
    cols = [c for c in rules.columns if c not in ("rule_id", "version")]
    latest = rules.groupBy("rule_id").agg(F.max(F.struct("version", *cols)).alias("r"))
    return latest.select("rule_id", "r.version", *[F.col(f"r.{c}").alias(c) for c in cols])


def latest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each rule."""
    return current_rules(read_table(spark, data_dir, "extraction_rules"))


LATEST_RULES_SQL = """
SELECT DISTINCT r.* FROM extraction_rules r
JOIN (SELECT rule_id, max(version) AS version FROM extraction_rules GROUP BY rule_id) m USING (rule_id, version)
"""


def parse_flag(value) -> bool:
    """The grouping flag: 'true' or 'false' in any case."""
    if isinstance(value, str) and value.strip().lower() in ("true", "false"):
        return value.strip().lower() == "true"
    raise ValueError(f"grouping flag must be 'true' or 'false', got {value!r}")


def rule_problems(spark: SparkSession, rule, dictionary_status: dict) -> list[str]:
    """Every problem with one rule's arguments; empty when the rule can run."""
    op = rule["operator"]
    problems = []
    if op not in OPERATORS:
        return ["bad_operator"]
    if op in ("find_entities", "match_dictionary"):
        try:
            check_entity_type(rule["entity_type"])
        except (TypeError, ValueError):
            problems.append("bad_entity_type")
    if op == "find_entities":
        try:
            parse_flag(rule["grouped"])
        except ValueError:
            problems.append("bad_flag")
    if op == "match_dictionary":
        status = dictionary_status.get(rule["dictionary_path"])
        if status is None:
            problems.append("missing_dictionary")
        elif status:
            problems.append("malformed_dictionary")
    arg = rule["argument"]
    if op == "match_token_pattern":
        try:
            validate_regexes(spark, compile_token_pattern(arg).value_regexes)
        except (TypeError, PatternError):
            problems.append("bad_pattern")
    if op in ("match_dependency_pattern", "relations_by_pattern"):
        try:
            compiled = parse_graph_pattern(arg)
            validate_regexes(spark, compiled.regexes)
            names = {n for n, k in compiled.names if k == "node"}
            if op == "relations_by_pattern" and not {"subject", "object", "verb"} <= names:
                problems.append("missing_name")
        except (TypeError, PatternError):
            problems.append("bad_pattern")
    if op == "relations_by_verb" and (not isinstance(arg, str) or not arg.strip() or _NUMBER.match(arg)):
        problems.append("bad_verb")
    return problems


def _dictionary_status(spark: SparkSession, data_dir: str) -> dict:
    files = D.latest_uploads(read_table(spark, data_dir, "dictionary_files"))
    rows = D.parsed_files(files).select("path", "parsed.malformed").collect()
    return {r["path"]: bool(r["malformed"]) for r in rows}


def checked_rules(spark: SparkSession, data_dir: str) -> list[dict]:
    rules = [r.asDict() for r in latest_rules(spark, data_dir).collect()]
    status = _dictionary_status(spark, data_dir)
    for r in rules:
        r["problems"] = rule_problems(spark, r, status)
    return rules


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per problem of a current rule's arguments: rule_id, problem.

    A dictionary file that cannot be parsed is the file's problem and is
    reported by ``validate_dictionary``.
    """
    rows = [(r["rule_id"], p) for r in checked_rules(spark, data_dir) for p in r["problems"] if p != "malformed_dictionary"]
    return spark.createDataFrame(rows, "rule_id bigint, problem string")


def run_rule(spark: SparkSession, data_dir: str, rule: dict) -> DataFrame:
    """The rows one valid rule extracts, with its rule_id and version."""
    op = rule["operator"]
    ann = read_annotations(spark, data_dir).select("tweet_id", "sentences")
    if op == "find_entities":
        out = find_entities(ann, rule["entity_type"], parse_flag(rule["grouped"]))
    elif op == "match_dictionary":
        entries = dictionary_entries(spark, data_dir, rule["dictionary_path"], rule["entity_type"])
        out = match_dictionary(read_tweets(spark, data_dir).select("tweet_id", "text"), entries, "text").drop("text")
    elif op == "match_token_pattern":
        out = match_token_pattern(ann, rule["argument"])
    elif op == "match_dependency_pattern":
        out = match_dependency_pattern(ann, rule["argument"])
    elif op == "relations_by_pattern":
        out = relations_by_pattern(ann, rule["argument"])
    else:
        out = relations_by_verb(ann, rule["argument"])
    out = out.drop("sentences")
    return out.select(F.lit(rule["rule_id"]).cast("bigint").alias("rule_id"), F.lit(rule["version"]).alias("version"), *out.columns)


_MANIFEST = "rule_id bigint, version int, target string, path string"


def finished_outputs(spark: SparkSession, root: str) -> list[Row]:
    """The manifest: one row per rule version whose output is complete."""
    try:
        return spark.read.schema(_MANIFEST).parquet(f"{root}/manifest").collect()
    except AnalysisException:  # nothing written yet
        return []


def refresh_rule_outputs(spark: SparkSession, data_dir: str, root: str, rules: list[dict]) -> list[tuple]:
    """Write the output of every enabled, valid rule whose current version has none yet.

    Returns (rule_id, version, target, written) for each such rule.
    """
    finished = {(r["rule_id"], r["version"]) for r in finished_outputs(spark, root)}
    done = []
    for rule in rules:
        if not rule["enabled"] or rule["problems"]:
            continue
        key = (rule["rule_id"], rule["version"])
        if key not in finished:
            path = f"{root}/{rule['target']}/{key[0]}-{key[1]}-{uuid.uuid4().hex}"
            write_table(run_rule(spark, data_dir, rule), path)
            write_table(spark.createDataFrame([(*key, rule["target"], path)], _MANIFEST).coalesce(1), f"{root}/manifest", mode="append")
        done.append((*key, rule["target"], key not in finished))
    return done


def current_output(spark: SparkSession, root: str, target: str) -> DataFrame:
    """A target table as readers see it: the latest version of each rule's output."""
    latest: dict[int, Row] = {}
    for r in sorted(finished_outputs(spark, root), key=lambda r: r["version"]):
        latest[r["rule_id"]] = r
    paths = [r["path"] for r in latest.values() if r["target"] == target]
    if not paths:
        return spark.createDataFrame([], "rule_id bigint, version int")
    return spark.read.option("mergeSchema", True).parquet(*paths)


def _summary(spark: SparkSession, root: str, done: list[tuple]) -> DataFrame:
    """``done`` with the number of rows that each rule has in its target now."""
    counts = spark.createDataFrame([], "rule_id bigint, n bigint")
    for target in sorted({target for _, _, target, _ in done}):
        counts = counts.unionByName(current_output(spark, root, target).groupBy("rule_id").agg(F.count("*").alias("n")))
    runs = spark.createDataFrame(done, "rule_id bigint, version int, target string, recomputed boolean")
    return runs.join(counts, "rule_id", "left").select(*runs.columns, F.coalesce("n", F.lit(0)).alias("rows"))


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every enabled, valid current rule and write its rows to its target table.

    Returns one row per rule run: rule_id, version, target, recomputed, rows.
    """
    root = fresh_dir(spark, "rule_outputs")
    done = refresh_rule_outputs(spark, data_dir, root, checked_rules(spark, data_dir))
    return _summary(spark, root, done)


def rule_output_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the registry as it stood before its last saved version, then as it stands now.

    The second pass recomputes only rules whose current version has no
    output yet; readers of a target table then see the new version's rows in
    place of the old ones.
    """
    root = fresh_dir(spark, "rule_outputs")
    rules_table = read_table(spark, data_dir, "extraction_rules")
    cutoff = rules_table.agg(F.max("updated_at")).first()[0]
    status = _dictionary_status(spark, data_dir)

    def checked(rules_df):
        rows = [r.asDict() for r in current_rules(rules_df).collect()]
        for r in rows:
            r["problems"] = rule_problems(spark, r, status)
        return rows

    refresh_rule_outputs(spark, data_dir, root, checked(rules_table.where(F.col("updated_at") < F.lit(cutoff))))
    done = refresh_rule_outputs(spark, data_dir, root, checked(rules_table))
    return _summary(spark, root, done)
