"""Secret scans with a trigram inverted index.

A rule's regular expression says which three-character pieces a match must
hold; they form a Boolean query, an OR of ANDs. The index has one posting for
each document and queried trigram in it. Intersecting the postings of a query
gives the rule's candidates, and only those are scanned with the expression.
Rules whose expression forces no trigram are scanned over every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.columns import let, running


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost and do not overlap; those whose
    ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs are dropped anyway, and a run has no second start, so the length can stand in the pattern.
    Rule("hex", r"[0-9a-f]{16,}"),
)

#: Between the lines of a key, also where a string spells line ends as a backslash and n.
_BREAK = r"(?:\s|\\[nr])*+"
#: From the heading to the END line. Without that line, to the end of the base64 text: its header fields, its long
#: lines, and a short last line that is padded or stands alone.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):\x20*[^\s\\]++)*+(?:{_BREAK}[A-Za-z0-9+/]{{20,}}+=*+)++"
    rf"(?:{_BREAK}[A-Za-z0-9+/]++=++|(?:\r?\n|\\n)[\x20\t]*+[A-Za-z0-9+/]++(?=[\x20\t]*+(?:[\r\n\\\"']|$)))?)?")

RULES = BASE_RULES + (
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}"),
)

_MOST_STRINGS = 64
SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"
#: Characters of a block of text that is cut as one.
_BLOCK = 1024


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams (lower case), one of which every match holds whole.

    Empty if the pattern forces none. Only pieces with a small fixed set of
    strings are used, which can make the query weaker but never wrong.
    """
    pieces = [p for p in _pieces(re._parser.parse(pattern)) if min(map(len, p)) >= 3]
    if not pieces:
        return []
    best = max(pieces, key=lambda p: (min(map(len, p)), -len(p)))
    queries = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in (x.lower() for x in best)}
    return sorted((q for q in queries if not any(other < q for other in queries)), key=sorted)


def _pieces(parsed) -> list[set[str]]:
    """Sets of strings, one of each of which every match holds, in order."""
    found, current = [], {""}
    for node in parsed:
        strings = _strings([node])
        if strings is not None and len(current) * len(strings) <= _MOST_STRINGS:
            current = {a + b for a in current for b in strings}
            continue
        found.append(current)
        current = {""}
        name, value = str(node[0]), node[1]
        if name == "MAX_REPEAT" and value[0] >= 1:
            found += _pieces(value[2])
        elif name == "SUBPATTERN":
            found += _pieces(value[3])
    return [*found, current]


def _strings(parsed) -> set[str] | None:
    """All strings that ``parsed`` matches, or None if they are many."""
    out = {""}
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            more = {chr(value)}
        elif name == "SUBPATTERN":
            more = _strings(value[3])
        elif name == "BRANCH":
            parts = [_strings(p) for p in value[1]]
            more = None if None in parts else set().union(*parts)
        elif name == "IN" and all(str(x[0]) == "LITERAL" for x in value):
            more = {chr(x[1]) for x in value}
        elif name == "MAX_REPEAT" and value[1] <= 3:
            once = _strings(value[2])
            more = None if once is None else {
                "".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
        else:
            more = None
        if more is None or len(out) * len(more) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def _terms(rules: tuple[Rule, ...]) -> list[tuple[str, str, int, int]]:
    """Rows (trigram, query id, bit, full mask); a query id is ``kind/alternative``."""
    return [(gram, f"{rule.kind}/{n}", 1 << i, (1 << len(grams)) - 1)
            for rule in rules for n, grams in enumerate(trigram_query(rule.pattern))
            for i, gram in enumerate(sorted(grams))]


def postings(docs: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each of ``grams`` in a document, in either case."""
    present = let(F.lower("text"), lambda text: F.filter(
        F.array(*[F.lit(g) for g in grams]), lambda g: F.contains(text, g)))
    return docs.select(F.explode(present).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row (doc_id, kinds) for each document that the index cannot rule out.

    A document answers an alternative if its postings set every bit of it.
    Rows that share a doc_id share their postings, so they can only gain
    candidates.
    """
    terms = _terms(rules)
    index = postings(docs, sorted({t[0] for t in terms}))
    queries = docs.sparkSession.createDataFrame(terms, "trigram string, query string, bit long, full long")
    return (index.join(F.broadcast(queries), "trigram")  # a few rows for each rule
            .groupBy("doc_id", "query").agg(F.bit_or("bit").alias("bits"), F.first("full").alias("full"))
            .where("bits = full")
            .groupBy("doc_id").agg(F.collect_set(F.substring_index("query", "/", 1)).alias("kinds")))


def matched(text: Column, rule: Rule, place: int) -> Column:
    """Spans of ``rule`` in ``text``: code points, end exclusive.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    found = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
                         F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("all"),
                         F.transform(part, F.length).alias("part"))
    # What follows the last match has a piece before it, but no match.
    spans = let(F.filter(found, lambda x: x["all"].isNotNull()), lambda ms: let(
        running(F.transform(ms, lambda x: x["before"] + x["all"]), lambda a, b: a + b),
        lambda ends: F.zip_with(ms, ends, lambda x, end: F.when(x["part"] >= rule.least, F.struct(
            (end - x["all"]).alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))))))
    return F.when(text.rlike(rule.pattern), F.array_compact(spans)).otherwise(F.array().cast(SPANS))


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row, spans``: every row of ``docs`` and the secrets of its text, by start, then by rule.

    Null text has none. Every row stays, repeated or with a null id.
    """
    queried = tuple(r for r in rules if trigram_query(r.pattern))
    joined = docs.select(F.struct("*").alias("row")).join(
        candidates(docs, queried), F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    found = []
    for place, rule in enumerate(rules):
        spans = matched(text, rule, place)
        found.append(F.when(F.array_contains("kinds", rule.kind), spans).otherwise(F.array().cast(SPANS))
                     if rule in queried else spans)
    return joined.select("row", F.sort_array(F.concat(*found)).alias("spans"))


def spelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``. Null stays null."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))

    def piece(of: Column, start: Column, end: Column) -> Column:
        """Characters from ``start`` to ``end``: only the blocks that hold them are touched."""
        first = (start / _BLOCK).cast("int")
        held = F.slice(of, first + 1, (end / _BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * _BLOCK + 1, end - start)

    def cut(of: Column, reached: Column) -> Column:
        """The text between the spans, where ``reached`` is how far each one and those before it go."""
        gaps = F.transform(spans, lambda s, i: F.struct(F.when(i > 0, F.get(reached, i - 1)).otherwise(0).alias("start"), s["start"].alias("end")))
        rest = F.struct(F.element_at(reached, -1).alias("start"), F.length(text).alias("end"))
        fresh = F.filter(gaps, lambda g: g["end"] >= g["start"])
        return F.array_join(F.transform(F.array_append(fresh, rest), lambda g: piece(of, g["start"], g["end"])), mark)

    done = let(blocks, lambda of: let(running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda reached: cut(of, reached)))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def only(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """The spans of ``rules`` alone."""
    return F.filter(spans, lambda s: reduce(lambda a, b: a | b, [s["kind"] == r.kind for r in rules]))
