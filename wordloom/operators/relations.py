"""Subject-verb-object triples of one verb lemma.

For every token whose lemma is the verb, subjects are its dependents by
``nsubj``, ``agent`` or ``xsubj`` and objects its dependents by ``dobj``,
``iobj`` or ``nsubjpass`` (a passive subject is reported as the object).
Every subject is paired with every object; a side without candidates is null,
and a verb with neither gives nothing.  Triples are distinct within one input
row, across its sentences (case-sensitive, nulls equal); equal triples of
different rows are all kept, so no table-wide ``distinct`` is involved and the
operator stays a per-row flat-map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordloom.operators.common import column_sql, emit, sql_str

SUBJECT_LABELS = ("nsubj", "agent", "xsubj")
OBJECT_LABELS = ("dobj", "iobj", "nsubjpass")


def _in(labels) -> str:
    return "(" + ", ".join(sql_str(x) for x in labels) + ")"


def verb_triples_sql(ann: str, verbs: list[str], with_lemma: bool = False) -> str:
    """Array of distinct (subject, object, verb) structs of one row.

    With several verbs, each triple also carries the ``lemma`` it was found
    for, and distinctness holds per lemma.
    """
    lemma_test = f"g.tok[i].lemma IN {_in(verbs)}"
    valid = (
        "filter(coalesce(s.edges, array()), e -> e.gov >= 0 AND e.gov < size(coalesce(s.tokens, array())) "
        "AND e.dep >= 0 AND e.dep < size(coalesce(s.tokens, array())))"
    )
    lemma_field = "'lemma', g.tok[v].lemma, " if with_lemma else ""

    def side(labels):
        return f"transform(filter(g.E, e -> e.gov = v AND e.rel IN {_in(labels)}), e -> g.tok[e.dep].word)"

    def triple(subj, obj):
        return f"named_struct({lemma_field}'subject', {subj}, 'object', {obj}, 'verb', g.tok[v].word)"

    per_verb = (
        f"transform(array(named_struct('S', {side(SUBJECT_LABELS)}, 'O', {side(OBJECT_LABELS)})), p -> "
        f"CASE WHEN size(p.S) = 0 AND size(p.O) = 0 THEN array() "
        f"WHEN size(p.S) = 0 THEN transform(p.O, o -> {triple('CAST(NULL AS STRING)', 'o')}) "
        f"WHEN size(p.O) = 0 THEN transform(p.S, x -> {triple('x', 'CAST(NULL AS STRING)')}) "
        f"ELSE flatten(transform(p.S, x -> transform(p.O, o -> {triple('x', 'o')}))) END)[0]"
    )
    per_sentence = (
        f"flatten(transform(array(named_struct('tok', coalesce(s.tokens, array()), 'E', {valid})), g -> "
        f"flatten(transform(filter(transform(g.tok, (t, i) -> i), i -> coalesce({lemma_test}, false)), v -> {per_verb}))))"
    )
    return f"array_distinct(flatten(transform(coalesce({ann}, array()), s -> {per_sentence})))"


def relations_by_verb(df: DataFrame, verb: str, *, annotations: str = "sentences", prefix: str = "") -> DataFrame:
    """Rows of ``df`` repeated once per distinct (subject, object, verb) of the row.

    ``verb`` is a literal lemma (a value such as ``/say/`` is not a regex).
    ``verb`` in the output is the token's word as written.
    """
    if isinstance(verb, bool) or not isinstance(verb, str):
        raise TypeError(f"verb must be a string, got {type(verb).__name__}")
    if not verb.strip():
        raise ValueError("verb must not be blank")
    ann = column_sql(df, annotations)
    return emit(df, verb_triples_sql(ann, [verb]), ["subject", "object", "verb"], "verb", prefix)
