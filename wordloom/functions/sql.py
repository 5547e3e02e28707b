"""The extraction operators as SQL table functions.

Two kinds of functions are registered in the session:

* :func:`register_entity_functions` adds ``find_entities(entity_type,
  sentences)`` and ``find_entity_runs(entity_type, sentences)``, whose type
  is an argument checked when the function runs;
* :func:`register_sql` compiles one operator with constant arguments (a token
  pattern, a graph pattern, a verb) under a name of your choice, taking the
  annotation column only;
* :func:`register_dictionary` does so for a dictionary, taking a text column.

The first two are SQL-bodied table functions over the same match expressions the
DataFrame operators use, so the planner sees an ordinary generator: no Python
runs per row.  Call them laterally::

    SELECT t.tweet_id, m.* FROM tweet_annotations t, LATERAL find_entity_runs('MONEY', t.sentences) m

Dictionary functions look their entries up in a saved table.  Spark turns the call into an
equi-join, in which each distinct text is matched once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators.common import check_entity_type, sql_str
from wordloom.operators.dictionary_match import held_keys_sql, keyed_entries
from wordloom.operators.entities import entity_runs_sql, entity_tokens_sql
from wordloom.operators.graph_pattern import compile_graph_pattern, graph_pattern_sql
from wordloom.operators.relations import verb_triples_sql
from wordloom.operators.token_pattern import PatternError, compile_token_pattern, token_pattern_sql, validate_regexes
from wordloom.plans.io import save_and_reload
from wordloom.schemas import ENTITY_TYPES

ANNOTATIONS_SQL_TYPE = (
    "ARRAY<STRUCT<tokens: ARRAY<STRUCT<word: STRING, before: STRING, pos: STRING, lemma: STRING, ner: STRING>>, "
    "edges: ARRAY<STRUCT<gov: INT, dep: INT, rel: STRING>>>>"
)
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked_type_sql() -> str:
    types = ", ".join(sql_str(t) for t in ENTITY_TYPES)
    return (
        f"CASE WHEN upper(entity_type) IN ({types}) THEN upper(entity_type) "
        f"ELSE raise_error(concat('unknown entity type ', coalesce(entity_type, 'NULL'))) END"
    )


def register_entity_functions(spark: SparkSession) -> None:
    """Register ``find_entities`` and ``find_entity_runs`` as SQL table functions."""
    etype = _checked_type_sql()
    tokens = entity_tokens_sql("sentences", "\0").replace(sql_str("\0"), etype)
    runs = entity_runs_sql("sentences", "\0").replace(sql_str("\0"), etype)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION find_entities(entity_type STRING, sentences {ANNOTATIONS_SQL_TYPE}) "
        f"RETURNS TABLE (sentence_idx INT, token_idx INT, match STRING) "
        f"RETURN SELECT inline({tokens})"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION find_entity_runs(entity_type STRING, sentences {ANNOTATIONS_SQL_TYPE}) "
        f"RETURNS TABLE (sentence_idx INT, start_token INT, end_token INT, match STRING) "
        f"RETURN SELECT inline({runs})"
    )


def _check_name(name: str) -> None:
    if not _NAME.match(name or ""):
        raise ValueError(f"bad function name {name!r}")


def register_dictionary(spark: SparkSession, name: str, entries: DataFrame) -> None:
    """Register dictionary matching as table function ``name(text)``, giving ``entry_idx, match``.

    ``entries`` is a dictionary as :func:`wordloom.operators.dictionary_match.match_dictionary`
    takes it; it is saved here, once, and the function reads the saved table.
    """
    _check_name(name)
    saved = save_and_reload(spark, entries if "key" in entries.columns else keyed_entries(entries), f"dictionary_{name}")
    table = f"{name}_entries"
    saved.createOrReplaceTempView(table)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS TABLE (entry_idx INT, match STRING) "
        f"RETURN SELECT d.entry_idx, d.entry FROM (SELECT explode({held_keys_sql('text', saved)}) AS held) k "
        f"JOIN {table} d ON d.key = k.held WHERE contains(text, d.entry)"
    )


def register_sql(spark: SparkSession, name: str, operator: str, argument=None) -> None:
    """Register one operator with a constant argument as table function ``name(sentences)``.

    ``operator`` is ``match_token_pattern``, ``match_dependency_pattern``,
    ``relations_by_pattern`` or ``relations_by_verb``; ``find_entities`` and ``find_entities_grouped``
    take the entity type as ``argument``.  Bad arguments fail here.
    """
    _check_name(name)
    if operator in ("find_entities", "find_entities_grouped"):
        etype = check_entity_type(argument)
        if operator == "find_entities":
            body, cols = entity_tokens_sql("sentences", etype), "sentence_idx INT, token_idx INT, match STRING"
        else:
            body, cols = entity_runs_sql("sentences", etype), "sentence_idx INT, start_token INT, end_token INT, match STRING"
    elif operator == "match_token_pattern":
        compiled = compile_token_pattern(argument)
        validate_regexes(spark, compiled.value_regexes)
        body = token_pattern_sql("sentences", compiled)
        groups = ", ".join(f"groupNum{i} STRING" for i in range(1, compiled.groups + 1))
        cols = "sentence_idx INT, start_token INT, end_token INT, match STRING" + (", " + groups if groups else "")
    elif operator == "match_dependency_pattern":
        compiled = compile_graph_pattern(spark.range(0), argument)
        body, names = graph_pattern_sql("sentences", compiled)
        kinds = dict(compiled.names)
        typed = []
        for n in names:
            if n in ("sentence_idx", "match_token") or n.endswith("_token") and kinds.get(n[:-6]) == "node":
                typed.append(f"{n} INT")
            else:
                typed.append(f"{n} STRING")
        cols = ", ".join(typed)
    elif operator == "relations_by_pattern":
        compiled = compile_graph_pattern(spark.range(0), argument)
        missing = {"subject", "object", "verb"} - {n for n, kind in compiled.names if kind == "node"}
        if missing:
            raise PatternError(f"relation pattern must name nodes subject, object and verb; missing {sorted(missing)}")
        matches, _ = graph_pattern_sql("sentences", compiled)
        fields = "'sentence_idx', m.sentence_idx, 'subject', m.subject, 'object', m.object, 'verb', m.verb"
        body, cols = f"transform({matches}, m -> named_struct({fields}))", "sentence_idx INT, subject STRING, object STRING, verb STRING"
    elif operator == "relations_by_verb":
        if not isinstance(argument, str) or not argument.strip():
            raise TypeError("relations_by_verb needs a verb lemma")
        body, cols = verb_triples_sql("sentences", [argument]), "subject STRING, object STRING, verb STRING"
    else:
        raise ValueError(f"unknown operator {operator!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(sentences {ANNOTATIONS_SQL_TYPE}) "
        f"RETURNS TABLE ({cols}) RETURN SELECT inline({body})"
    )
