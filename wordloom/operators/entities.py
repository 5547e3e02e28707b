"""Entity operators over the annotation column.

``find_entities`` returns one row per token tagged with an entity type, or,
with ``group=True``, one row per maximal run of adjacent tokens of that type
joined by one space.  ``mention_runs`` returns the runs of all seven types at
once; it is what the corpus analytics build on.

Runs are found with array functions inside each sentence: a token starts a
run when its tag differs from the previous token's, and ends one when it
differs from the next token's; the k-th start pairs with the k-th end.  This
is linear in the sentence length, needs no window (analytic windows are not
allowed on streams) and keeps every token of a run, however long.  Runs never
cross a sentence boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordloom.operators.common import check_entity_type, check_flag, column_sql, emit, sql_str
from wordloom.schemas import ENTITY_TYPES

_TYPES_SQL = "(" + ", ".join(sql_str(t) for t in ENTITY_TYPES) + ")"


def entity_tokens_sql(ann: str, entity_type: str) -> str:
    """Array of (sentence_idx, token_idx, match) for tokens tagged ``entity_type``."""
    t = sql_str(entity_type)
    return (
        f"transform(flatten(transform(coalesce({ann}, array()), (s, si) -> "
        f"filter(transform(coalesce(s.tokens, array()), (t, ti) -> "
        f"named_struct('sentence_idx', si, 'token_idx', ti, 'match', t.word, 'ner', t.ner)), "
        f"x -> x.ner = {t}))), "
        f"x -> named_struct('sentence_idx', x.sentence_idx, 'token_idx', x.token_idx, 'match', x.match))"
    )


def _indices(tokens: str) -> str:
    return f"transform({tokens}, (t, i) -> i)"


def entity_runs_sql(ann: str, entity_type: str | None = None) -> str:
    """Array of runs (sentence_idx, start_token, end_token, [entity_type,] match).

    With ``entity_type`` None, runs of every one of the seven types are
    returned and each carries its type.
    """
    tok = "coalesce(s.tokens, array())"
    here = f"{tok}[i].ner"
    if entity_type is None:
        inside = f"{here} IN {_TYPES_SQL}"
        start = f"{inside} AND NOT (get({tok}, i - 1).ner <=> {here})"
        end = f"{inside} AND NOT (get({tok}, i + 1).ner <=> {here})"
        type_field = f"'entity_type', {tok}[a].ner, "
    else:
        t = sql_str(entity_type)
        start = f"({here} <=> {t}) AND NOT (get({tok}, i - 1).ner <=> {t})"
        end = f"({here} <=> {t}) AND NOT (get({tok}, i + 1).ner <=> {t})"
        type_field = ""
    return (
        f"flatten(transform(coalesce({ann}, array()), (s, si) -> zip_with("
        f"filter({_indices(tok)}, i -> {start}), "
        f"filter({_indices(tok)}, i -> {end}), "
        f"(a, b) -> named_struct('sentence_idx', si, 'start_token', a, 'end_token', b, {type_field}"
        f"'match', array_join(transform(slice({tok}, a + 1, b - a + 1), t -> t.word), ' ')))))"
    )


def mention_at_sql(tokens: str, i: str) -> str:
    """The mention that token ``i`` is part of: the run of tokens sharing its tag, joined by one space, or its word alone if it has none."""
    other = f"k -> coalesce({tokens}[k].ner, 'O') <> {tokens}[{i}].ner"
    first = f"coalesce(array_max(filter(sequence(0, {i}), {other})), -1) + 1"
    last = f"coalesce(array_min(filter(sequence({i}, size({tokens}) - 1), {other})), size({tokens})) - 1"
    run = f"array_join(transform(slice({tokens}, {first} + 1, {last} - ({first}) + 1), t -> t.word), ' ')"
    return f"if(coalesce({tokens}[{i}].ner, 'O') = 'O', {tokens}[{i}].word, {run})"


TOKEN_FIELDS = ["sentence_idx", "token_idx", "match"]
RUN_FIELDS = ["sentence_idx", "start_token", "end_token", "match"]
ALL_RUN_FIELDS = ["sentence_idx", "start_token", "end_token", "entity_type", "match"]


def find_entities(
    df: DataFrame,
    entity_type: str,
    group: bool = False,
    *,
    annotations: str = "sentences",
    prefix: str = "",
) -> DataFrame:
    """Rows of ``df`` repeated once per entity token (or run) of one type.

    The type is accepted in any case and must be one of the seven types.
    Added columns: ``sentence_idx, token_idx, match`` or, grouped,
    ``sentence_idx, start_token, end_token, match``.
    """
    etype = check_entity_type(entity_type)
    check_flag(group, "group")
    ann = column_sql(df, annotations)
    if group:
        return emit(df, entity_runs_sql(ann, etype), RUN_FIELDS, "start_token", prefix)
    return emit(df, entity_tokens_sql(ann, etype), TOKEN_FIELDS, "token_idx", prefix)


def mention_runs(df: DataFrame, *, annotations: str = "sentences", prefix: str = "") -> DataFrame:
    """Rows of ``df`` repeated once per entity run of any of the seven types.

    Added columns: ``sentence_idx, start_token, end_token, entity_type, match``.
    """
    ann = column_sql(df, annotations)
    return emit(df, entity_runs_sql(ann, None), ALL_RUN_FIELDS, "start_token", prefix)
