"""Credentials in documents, found through an inverted index of trigrams.

Each rule's regular expression is turned into the trigrams that any match must hold.  Each block of documents gets
an index of those trigrams; intersecting the postings leaves the few documents in which the expression is then run.
A rule that needs no trigram, such as a run of hexadecimal digits, is run on every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string, start:bigint, end:bigint>>"
#: Bytes of text that are indexed at a time; the index of a block takes about thirteen times as much memory.
CHUNK_BYTES = 1 << 20
#: Alternatives that are followed while literal text is put together; beyond it the text is cut there.
MOST_ALTERNATIVES = 64

#: All of these must hold; each holds if one of its alternatives does, which needs all its trigrams.
Query = list[list[frozenset[str]]]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[k:k + 3] for k in range(len(text) - 2))


class _Needs:
    """Collects what a match must hold while the parts of an expression are read from left to right."""

    def __init__(self) -> None:
        self.query: Query = []
        self.ends = {""}  # the literal texts that may stand right before the next part
        self.exact = True

    def cut(self) -> None:
        if all(len(t) > 2 for t in self.ends):
            self.query.append([_trigrams(t) for t in self.ends])
        self.ends, self.exact = {""}, False

    def then(self, texts: set[str] | None) -> None:
        if texts is None or len(self.ends) * len(texts) > MOST_ALTERNATIVES:
            self.cut()
        else:
            self.ends = {a + b for a in self.ends for b in texts}

    def part(self, code, value) -> None:
        if code is op.LITERAL:
            self.then({chr(value).lower()})
        elif code is op.IN:
            some = all(c is op.LITERAL for c, _ in value)
            self.then({chr(v).lower() for _, v in value} if some else None)
        elif code is op.SUBPATTERN:
            self.inner([value[-1]])
        elif code is op.BRANCH:
            self.inner(value[1])
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, repeated = value
            inside = _read(repeated)
            if inside.exact and (least, most) == (0, 1):
                self.then({"", *inside.ends})
            else:
                for _ in range(min(least, 3)):
                    self.inner([repeated])
                if (least, most) != (least, least) or least > 3:
                    self.cut()
        elif code is not op.AT:
            self.cut()

    def inner(self, branches: list) -> None:
        read = [_read(b) for b in branches]
        if all(r.exact for r in read):
            return self.then(set().union(*(r.ends for r in read)))
        self.cut()
        for r in read:
            r.cut()
        if len(read) == 1:
            self.query += read[0].query
        elif all(r.query for r in read):  # one condition of each branch will do
            self.query.append([t for r in read for t in max(r.query, key=lambda c: min(map(len, c)))])


def _read(parts) -> _Needs:
    needs = _Needs()
    for code, value in parts:
        needs.part(code, value)
    return needs


def trigram_query(pattern: str) -> Query:
    """The lower-cased trigrams that a text must hold for the expression to match; empty if it needs none."""
    needs = _read(_parser.parse(pattern))
    needs.cut()
    return needs.query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long the given group of a match must be at least."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


#: Up to the END line, unless another BEGIN line comes first.  Without an END line: PEM headers and base64, in which line
#: ends may be escaped, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]|-(?!----BEGIN |----END [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\+[nr])*+[A-Za-z]{1,20}-[A-Za-z-]{1,20}:[^\\\r\n]*+)*+(?:[A-Za-z0-9+/=\s]|\\+[nrtu/])*+)")
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", PRIVATE_KEY),
)


class TrigramIndex:
    """Which texts of a block hold each of the given trigrams."""

    def __init__(self, trigrams: list[str]) -> None:
        self.row = {t: k for k, t in enumerate(trigrams)}
        self.number = np.zeros(1 << 24, np.uint16)
        for t, k in self.row.items():
            a, b, c = t.encode("latin-1")
            self.number[a << 16 | b << 8 | c] = k + 1

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """One row of flags for each trigram."""
        joined = np.frombuffer(b"\xff\xff".join(texts).lower() + b"\xff\xff", np.uint8)
        starts = np.cumsum([0, *(len(t) + 2 for t in texts)])
        code = joined[:-2].astype(np.uint32) << 16 | joined[1:-1].astype(np.uint32) << 8 | joined[2:]
        number = self.number[code]
        at = np.flatnonzero(number)
        held = np.zeros((len(self.row), len(texts)), bool)
        held[number[at] - 1, np.searchsorted(starts, at, "right") - 1] = True
        return held

    def candidates(self, query: Query, held: np.ndarray) -> np.ndarray:
        """Texts that satisfy a query, by intersecting and uniting postings."""
        left = np.ones(held.shape[1], bool)
        for either in query:
            left &= np.any([held[[self.row[t] for t in every]].all(axis=0) for every in either], axis=0)
        return np.flatnonzero(left)


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of secrets in a text column: kind, start and end (code points, end exclusive), by start and then rule.

    Per rule, matches are leftmost and don't overlap, and those that are too short are dropped afterwards.  Null and
    empty texts have none.
    """
    def ascii_only(q: Query) -> Query:
        return [c for c in q if all(t.isascii() for every in c for t in every)]

    queries = [ascii_only(trigram_query(r.pattern)) for r in rules]
    trigrams = sorted({t for q in queries for either in q for every in either for t in every})

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = TrigramIndex(trigrams)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for texts in batches:
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            raw, begin = texts.cast(pa.binary()), 0
            while begin < len(raw):
                block, size = [], 0
                while begin + len(block) < len(raw) and size < CHUNK_BYTES:
                    block.append(raw[begin + len(block)].as_py() or b"")
                    size += len(block[-1])
                held = index.postings(block)
                for order, (rule, query) in enumerate(zip(rules, queries)):
                    for k in (index.candidates(query, held) + begin).tolist():
                        found[k] += [(m.start(), order, m.end()) for m in rule.regex.finditer(texts[k].as_py() or "")
                                     if m.end(rule.group) - m.start(rule.group) >= rule.least]
                begin += len(block)
            yield pa.array([[(rules[o].kind, a, b) for a, o, b in sorted(f)] for f in found], pa.list_(kind))

    return scan(text.cast("string"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each stretch covered by spans replaced by ``[kind]`` of the first; null stays null."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, s in zip(texts, found):
            whole, spans_of = t.as_py(), s.as_py()
            if spans_of:
                pieces, done = [], 0
                for x in spans_of:
                    if x["start"] >= done:
                        pieces += [whole[done:x["start"]], f"[{x['kind']}]"]
                    done = max(done, x["end"])
                whole = "".join([*pieces, whole[done:]])
            out.append(whole)
        return pa.array(out, pa.string())

    # Most texts have no secrets and needn't be sent to Python a second time.
    some = F.size(spans) > 0
    return F.when(some, cut(F.when(some, text), spans)).otherwise(text)
