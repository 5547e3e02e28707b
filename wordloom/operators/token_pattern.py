"""Regular expressions over annotated tokens.

A pattern such as ``([ner:PERSON]+) [lemma:donate] ([ner:MONEY]+)`` is a
regular expression whose letters are token tests.  Supported syntax:

* token tests in brackets: ``[field:value]``, ``[field:/regex/]``, ``[]`` for
  any token, and ``!``, ``&``, ``|`` and parentheses inside the brackets;
  fields are ``word``, ``tag`` (or ``pos``), ``lemma`` and ``ner``;
* ``/regex/`` alone tests the word;
* sequence, ``|``, capturing ``( )`` and non-capturing ``(?: )`` groups;
* quantifiers ``* + ? {n} {n,} {n,m}``, each optionally reluctant (``?``);
* ``^`` and ``$`` for the sentence start and end.

Value regexes must match the whole field, as Java's ``matches``.  A null
field never passes a test.

How it runs: every distinct token test becomes one flag.  Each token is
written as a fixed-width cell ``<`` + zero-padded position + one ``T``/``F``
per flag, and the pattern is compiled to one Java regex over the cells, where
a token test is a fixed-width cell regex.  ``regexp_extract_all`` then finds
the leftmost, non-overlapping, greedy matches inside each sentence in the
JVM; a match's first cell gives its start and its length gives its size.
Fixed-width cells keep repeated single-token groups on the regex engine's
iterative path, so long sentences do not exhaust the stack; an alternation
of single-token tests is folded into one flag for the same reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.common import column_sql, emit, sql_str

# Width of the zero-padded token position written into each cell.
POSITION_WIDTH = 10
_FIELDS = {"word": "word", "tag": "pos", "pos": "pos", "lemma": "lemma", "ner": "ner"}


class PatternError(ValueError):
    """The pattern does not parse or names an unknown field."""


@dataclass(frozen=True)
class Pred:
    """A token test: op is 'any', 'eq', 're', 'and', 'or' or 'not'."""

    op: str
    field: str = ""
    value: str = ""
    args: tuple = ()


class _Parser:
    def __init__(self, text: str):
        self.s = text
        self.i = 0
        self.groups = 0

    def error(self, msg: str):
        raise PatternError(f"{msg} at offset {self.i} in token pattern {self.s!r}")

    def ws(self):
        while self.i < len(self.s) and self.s[self.i].isspace():
            self.i += 1

    def peek(self, k: int = 1) -> str:
        return self.s[self.i : self.i + k]

    def take(self, tok: str):
        if not self.s.startswith(tok, self.i):
            self.error(f"expected {tok!r}")
        self.i += len(tok)

    # sequence level -------------------------------------------------------
    def parse(self):
        node = self.alt()
        self.ws()
        if self.i != len(self.s):
            self.error("unexpected character")
        return node

    def alt(self):
        branches = [self.seq()]
        self.ws()
        while self.peek() == "|":
            self.i += 1
            branches.append(self.seq())
            self.ws()
        return branches[0] if len(branches) == 1 else ("alt", tuple(branches))

    def seq(self):
        items = []
        while True:
            self.ws()
            c = self.peek()
            if c == "" or c in "|)":
                break
            items.append(self.quantified(self.atom()))
        return ("seq", tuple(items))

    def atom(self):
        c = self.peek()
        if c == "(":
            self.i += 1
            capture = True
            if self.peek(2) == "?:":
                self.i += 2
                capture = False
            elif self.peek(2) in ("?<", "?$"):
                self.i += 2
                while self.i < len(self.s) and (self.s[self.i].isalnum() or self.s[self.i] == "_"):
                    self.i += 1
                if self.peek() == ">":
                    self.i += 1
            if capture:
                self.groups += 1
            inner = self.alt()
            self.ws()
            self.take(")")
            return ("group", capture, inner)
        if c == "[":
            self.i += 1
            self.ws()
            if self.peek() == "]":
                self.i += 1
                return ("token", Pred("any"))
            pred = self.pred_or()
            self.ws()
            self.take("]")
            return ("token", pred)
        if c == "/":
            return ("token", Pred("re", "word", self.regex_literal()))
        if c in "^$":
            self.i += 1
            return ("anchor", c)
        self.error("expected a token test, group or anchor")

    def quantified(self, node):
        while True:
            c = self.peek()
            if c in ("*", "+", "?"):
                self.i += 1
                lo, hi = {"*": (0, None), "+": (1, None), "?": (0, 1)}[c]
            elif c == "{":
                j = self.s.find("}", self.i)
                if j < 0:
                    self.error("unclosed repeat")
                body = self.s[self.i + 1 : j]
                parts = body.split(",")
                try:
                    if len(parts) == 1:
                        lo = hi = int(parts[0])
                    elif len(parts) == 2:
                        lo = int(parts[0]) if parts[0].strip() else 0
                        hi = int(parts[1]) if parts[1].strip() else None
                    else:
                        raise ValueError
                except ValueError:
                    self.error("bad repeat")
                if hi is not None and hi < lo:
                    self.error("bad repeat bounds")
                self.i = j + 1
            else:
                return node
            lazy = False
            if self.peek() == "?":
                self.i += 1
                lazy = True
            if node[0] == "anchor":
                self.error("quantified anchor")
            node = ("repeat", node, lo, hi, lazy)

    # token test level -----------------------------------------------------
    def pred_or(self):
        args = [self.pred_and()]
        self.ws()
        while self.peek() == "|":
            self.i += 1
            args.append(self.pred_and())
            self.ws()
        return args[0] if len(args) == 1 else Pred("or", args=tuple(args))

    def pred_and(self):
        args = [self.pred_not()]
        self.ws()
        while self.peek() == "&":
            self.i += 1
            args.append(self.pred_not())
            self.ws()
        return args[0] if len(args) == 1 else Pred("and", args=tuple(args))

    def pred_not(self):
        self.ws()
        if self.peek() == "!":
            self.i += 1
            return Pred("not", args=(self.pred_not(),))
        if self.peek() == "(":
            self.i += 1
            p = self.pred_or()
            self.ws()
            self.take(")")
            return p
        if self.peek() == "/":
            return Pred("re", "word", self.regex_literal())
        j = self.i
        while self.i < len(self.s) and (self.s[self.i].isalnum() or self.s[self.i] == "_"):
            self.i += 1
        name = self.s[j : self.i]
        if name not in _FIELDS:
            self.i = j
            self.error(f"unknown token field {name!r}")
        self.ws()
        self.take(":")
        self.ws()
        if self.peek() == "/":
            return Pred("re", _FIELDS[name], self.regex_literal())
        if self.peek() == '"':
            return Pred("eq", _FIELDS[name], self.quoted())
        j = self.i
        while self.i < len(self.s) and not self.s[self.i].isspace() and self.s[self.i] not in "]|&)":
            self.i += 1
        if j == self.i:
            self.error("empty value")
        return Pred("eq", _FIELDS[name], self.s[j : self.i])

    def regex_literal(self) -> str:
        self.take("/")
        out = []
        while self.i < len(self.s):
            c = self.s[self.i]
            if c == "\\" and self.i + 1 < len(self.s) and self.s[self.i + 1] == "/":
                out.append("/")
                self.i += 2
                continue
            if c == "\\" and self.i + 1 < len(self.s):
                out.append(self.s[self.i : self.i + 2])
                self.i += 2
                continue
            if c == "/":
                self.i += 1
                return "".join(out)
            out.append(c)
            self.i += 1
        self.error("unclosed /regex/")

    def quoted(self) -> str:
        self.take('"')
        out = []
        while self.i < len(self.s):
            c = self.s[self.i]
            if c == "\\" and self.i + 1 < len(self.s):
                out.append(self.s[self.i + 1])
                self.i += 2
                continue
            if c == '"':
                self.i += 1
                return "".join(out)
            out.append(c)
            self.i += 1
        self.error("unclosed string")


def _fold_alternatives(node):
    """Fold an alternation of single-token tests into one token test."""
    kind = node[0]
    if kind == "seq":
        return ("seq", tuple(_fold_alternatives(n) for n in node[1]))
    if kind == "group":
        return ("group", node[1], _fold_alternatives(node[2]))
    if kind == "repeat":
        return ("repeat", _fold_alternatives(node[1]), *node[2:])
    if kind == "alt":
        branches = tuple(_fold_alternatives(b) for b in node[1])
        singles = []
        for b in branches:
            if b[0] == "seq" and len(b[1]) == 1 and b[1][0][0] == "token":
                singles.append(b[1][0][1])
            else:
                return ("alt", branches)
        return ("seq", (("token", Pred("or", args=tuple(singles))),))
    return node


@dataclass
class CompiledPattern:
    regex: str
    predicates: list
    groups: int
    value_regexes: list

    @property
    def cell_width(self) -> int:
        return 1 + POSITION_WIDTH + len(self.predicates)


def compile_token_pattern(pattern: str) -> CompiledPattern:
    """Parse ``pattern`` and compile it to a regex over token cells."""
    if not isinstance(pattern, str):
        raise TypeError(f"token pattern must be a string, got {type(pattern).__name__}")
    if not pattern.strip():
        raise PatternError("empty token pattern")
    parser = _Parser(pattern)
    tree = _fold_alternatives(parser.parse())
    preds: list[Pred] = []
    index: dict[Pred, int] = {}
    regexes: list[str] = []

    def collect(p: Pred):
        if p.op == "re":
            regexes.append(p.value)
        for a in p.args:
            collect(a)

    def flag_of(p: Pred) -> int:
        if p not in index:
            index[p] = len(preds)
            preds.append(p)
            collect(p)
        return index[p]

    # First pass assigns flags so the cell width is known.
    def visit(n):
        if n[0] == "token" and n[1].op != "any":
            flag_of(n[1])
        elif n[0] in ("seq", "alt"):
            for c in n[1]:
                visit(c)
        elif n[0] == "group":
            visit(n[2])
        elif n[0] == "repeat":
            visit(n[1])

    visit(tree)
    k = len(preds)

    def emit_re(n) -> str:
        kind = n[0]
        if kind == "token":
            if n[1].op == "any":
                return f"(?:<.{{{POSITION_WIDTH + k}}})"
            f = index[n[1]]
            before = POSITION_WIDTH + f
            after = k - f - 1
            tail = f".{{{after}}}" if after else ""
            return f"(?:<.{{{before}}}T{tail})"
        if kind == "seq":
            return "".join(emit_re(c) for c in n[1])
        if kind == "alt":
            return "(?:" + "|".join(emit_re(c) for c in n[1]) + ")"
        if kind == "group":
            return ("(" if n[1] else "(?:") + emit_re(n[2]) + ")"
        if kind == "repeat":
            inner, lo, hi, lazy = n[1], n[2], n[3], n[4]
            body = emit_re(inner)
            if not body.startswith("(") or not body.endswith(")"):
                body = "(?:" + body + ")"
            q = {(0, None): "*", (1, None): "+", (0, 1): "?"}.get((lo, hi))
            if q is None:
                q = f"{{{lo},}}" if hi is None else f"{{{lo},{hi}}}"
            return body + q + ("?" if lazy else "")
        if kind == "anchor":
            return "^" if n[1] == "^" else "$"
        raise AssertionError(kind)

    return CompiledPattern(emit_re(tree), preds, parser.groups, regexes)


def validate_regexes(spark: SparkSession, regexes: list[str]) -> None:
    """Compile every value regex in the JVM, raising ValueError on the driver."""
    if not regexes:
        return
    try:
        spark.range(1).select(*[F.lit("").rlike(r).alias(f"r{i}") for i, r in enumerate(regexes)]).collect()
    except Exception as exc:
        raise PatternError(f"invalid regular expression in token pattern: {exc}") from None


def _test_sql(p: Pred, t: str) -> str:
    """Test of token ``t``; null where it depends on a missing field."""
    if p.op == "any":
        return "true"
    if p.op == "eq":
        return f"{t}.{p.field} = {sql_str(p.value)}"
    if p.op == "re":
        return f"{t}.{p.field} RLIKE {sql_str('^(?:' + p.value + ')$')}"
    if p.op == "not":
        return f"(NOT {_test_sql(p.args[0], t)})"
    joiner = " AND " if p.op == "and" else " OR "
    return "(" + joiner.join(_test_sql(a, t) for a in p.args) + ")"


def _pred_sql(p: Pred, t: str) -> str:
    """Whether token ``t`` passes; a missing field passes no test, negated ones included."""
    return f"coalesce({_test_sql(p, t)}, false)"


def span_sql(tokens: str, start: str, length: str) -> str:
    """Text of ``length`` tokens from ``start`` with the source spacing."""
    return (
        f"concat(coalesce(get({tokens}, {start}).word, ''), array_join(transform(slice({tokens}, {start} + 2, {length} - 1), "
        f"t -> concat(coalesce(t.before, ''), coalesce(t.word, ''))), ''))"
    )


def token_pattern_sql(ann: str, compiled: CompiledPattern) -> str:
    """Array of matches (sentence_idx, start_token, end_token, match, groupNum1..N)."""
    w = POSITION_WIDTH
    cw = compiled.cell_width
    flags = "".join(f", if({_pred_sql(p, 't')}, 'T', 'F')" for p in compiled.predicates)
    cells = f"array_join(transform(g.tok, (t, i) -> concat('<', lpad(cast(i AS STRING), {w}, '0'){flags})), '')"
    rx = sql_str(compiled.regex)
    extracts = ", ".join(f"regexp_extract_all(c, {rx}, {gi})" for gi in range(compiled.groups + 1))

    def start_of(x: str) -> str:
        return f"try_cast(substring({x}, 2, {w}) AS INT)"  # null for an empty match, which is dropped

    def size_of(x: str) -> str:
        return f"(length({x}) DIV {cw})"

    fields = [
        "'sentence_idx', si",
        f"'start_token', {start_of('z.`0`')}",
        f"'end_token', {start_of('z.`0`')} + {size_of('z.`0`')} - 1",
        f"'match', {span_sql('g.tok', start_of('z.`0`'), size_of('z.`0`'))}",
    ]
    for gi in range(1, compiled.groups + 1):
        zg = f"z.`{gi}`"
        fields.append(
            f"'groupNum{gi}', if({zg} = '', CAST(NULL AS STRING), {span_sql('g.tok', start_of(zg), size_of(zg))})"
        )
    zipped = f"arrays_zip({extracts})" if compiled.groups else f"transform(regexp_extract_all(c, {rx}, 0), m -> named_struct('0', m))"
    per_sentence = (
        f"filter(transform({zipped}, z -> named_struct({', '.join(fields)})), x -> x.end_token >= x.start_token)"
    )
    return (
        f"flatten(transform(coalesce({ann}, array()), (s, si) -> "
        f"flatten(transform(array(named_struct('tok', coalesce(s.tokens, array()))), g -> "
        f"flatten(transform(array({cells}), c -> {per_sentence}))))))"
    )


def match_token_pattern(df: DataFrame, pattern: str, *, annotations: str = "sentences", prefix: str = "") -> DataFrame:
    """Rows of ``df`` repeated once per token-pattern match.

    Added columns: ``sentence_idx, start_token, end_token, match`` and one
    ``groupNumK`` per capturing group.  ``match`` and the groups rebuild the
    token span with the source spacing.  Bad patterns fail here, before any
    data is read.
    """
    compiled = compile_token_pattern(pattern)
    validate_regexes(df.sparkSession, compiled.value_regexes)
    ann = column_sql(df, annotations)
    fields = ["sentence_idx", "start_token", "end_token", "match"] + [
        f"groupNum{i}" for i in range(1, compiled.groups + 1)
    ]
    return emit(df, token_pattern_sql(ann, compiled), fields, "start_token", prefix)
