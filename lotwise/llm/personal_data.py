"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give the base spans, which always count. Looser generators propose further
spans, which overlap: numbers with other separators or a mistyped digit, addresses written to
hide from patterns. Boosted trees judge those by format and context. They learn from the
corpus: strict matches, as they stand and rewritten into the loose forms, are examples of
personal data, and the other candidates are the look-alikes to tell them from. What the strict
patterns check exactly (check digits, digit counts, ranges) is kept from the trees. Thresholds
set for each kind on held-out candidates decide which are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import map_pieces
from lotwise.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")

_ANY = re.compile(r"[0-9@]")
_SPELLED_AT = re.compile(r"[(\[] ?at ?[)\]]", re.IGNORECASE)
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits that no address follows is passed over as a whole.
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|[(\[] ?at ?[)\]]) ?[\w-]+(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[\w-]+)+", re.IGNORECASE)
_LOOSE_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().,/-]{0,2}[0-9]){6,}")
_CONTEXT = tuple(re.compile(x, re.IGNORECASE) for x in (r"mail|contact", r"\bip\b|address|host|server", r"card|visa|credit|carte|karte|tarjeta", r"phone|tel|call|mobil|fax"))
CONTEXT_CHARS = 30

# Lengths and counts from here on look the same to the trees.
LONG = 40
# Share of held-out candidates above a kind's threshold that must stem from strict matches.
PRECISION = 0.9


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            after = domain.end()
            yield start, after
        else:
            after = at + 1
        at = text.find("@", after)


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's strict pattern that pass its check."""
    if not _ANY.search(text):
        return []
    spans = [Span("email", *x) for x in _emails(text)]
    for m in _IP.finditer(text):
        if m[1] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(Span("phone", *m.span()))
    return spans


def candidate_spans(text: str) -> list[Span]:
    """What the loose generators propose. One stretch of text may be proposed as several kinds."""
    if not _ANY.search(text) and not _SPELLED_AT.search(text):
        return []
    spans = [Span("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        spans += [Span(kind, *m.span()) for kind in KINDS[1:]]
    return spans


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, without what the strict patterns check exactly."""
    own = text[span.start : span.end]
    # Digits say nothing about an e-mail address.
    groups = [] if span.kind == "email" else re.findall("[0-9]+", own)
    before, after = text[max(0, span.start - CONTEXT_CHARS) : span.start], text[span.end : span.end + 1]
    values = [
        KINDS.index(span.kind), len(own), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        own.count("."), own.count(" "), own.count("-"), own.count("("), own.count("@"), own.startswith("+"),
        before[-1:].isalnum(), after.isalnum(), before[-1:] in ('"', "'", "="), *(bool(x.search(before)) for x in _CONTEXT),
    ]
    return [float(min(v, LONG)) for v in values]


def loose_forms(own: str, kind: str) -> list[str]:
    """Ways to write a strict match that its pattern doesn't accept."""
    if kind == "email":
        local, _, domain = own.partition("@")
        return [f"{local} (at) {domain}", f"{local}[at]{domain.replace('.', '[dot]')}", f"{local} (at) {domain.replace('.', ' (dot) ')}"]
    groups = re.findall("[0-9]+", own)
    if kind == "ip":
        return [". ".join(groups), ",".join(groups)]
    if kind == "card":
        digits = "".join(groups)
        fours = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return [".".join(fours), "/".join(fours)]
    return [own[1:], "/".join(groups), f"+{groups[0]} {'/'.join(groups[1:])}"]


def examples(text: str) -> Iterator[tuple[list[float], bool]]:
    """(features, label) of what `text` teaches: its strict matches in all forms, and the look-alikes."""
    base = base_spans(text)
    for span in base:
        before, after = text[max(0, span.start - CONTEXT_CHARS) : span.start], text[span.end : span.end + 1]
        own = text[span.start : span.end]
        for form in [own, *loose_forms(own, span.kind)]:
            for kind in KINDS[:1] if span.kind == "email" else KINDS[1:]:
                yield features(before + form + after, Span(kind, len(before), len(before) + len(form))), kind == span.kind
    for span in _apart(candidate_spans(text), base):
        yield features(text, span), False


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The `spans` that overlap none of `others`, in time that doesn't grow with their product."""
    taken = sorted((o.start, o.end) for o in others)
    starts, ends = [t[0] for t in taken], list(accumulate((t[1] for t in taken), max))
    before = lambda s: bisect_left(starts, s.end)
    return [s for s in spans if not before(s) or ends[before(s) - 1] <= s.start]


class Judge(NamedTuple):
    trees: BoostedTrees
    thresholds: np.ndarray  # by kind, as in KINDS


def fit_judge(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> Judge:
    """Trees and thresholds from features `x` with labels `y` that occur `n` times; every fourth is held out for the thresholds."""
    thresholds = np.full(len(KINDS), np.inf)
    if n.sum() < 8:
        return Judge(BoostedTrees([], -10.0, 0.0), thresholds)
    held = np.cumsum(n) // 4 - (np.cumsum(n) - n) // 4
    fitted = n > held
    trees = BoostedTrees.fit(x[fitted], y[fitted], (n - held)[fitted])
    for kind in range(len(KINDS)):
        own = (held > 0) & (x[:, 0] == kind)
        # Candidates with equal scores pass or fail together.
        scores, place = np.unique(trees.predict(x[own]), return_inverse=True)
        passed = lambda counts: np.cumsum(np.bincount(place, counts, len(scores))[::-1])[::-1]
        precise = scores[(scores >= 0.5) & (passed(held[own] * y[own]) >= PRECISION * passed(held[own]))]
        if len(precise):
            thresholds[kind] = precise[0]
    return Judge(trees, thresholds)


def _learn(docs: DataFrame) -> Judge:
    """A judge fitted to the examples of all documents, counted by their features."""

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row for text in piece.column("text").to_pylist() for row in examples(text)]
        x = pa.array([r[0] for r in rows], pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([x, pa.array([r[1] for r in rows], pa.bool_())], ["x", "y"])

    found = map_pieces(docs.where("text is not null").select("text"), work, "x array<double>, y boolean")
    # In an order of no meaning, so that those held out are like the others.
    counted = found.groupBy("x", "y").agg(F.count("*").alias("n")).orderBy(F.xxhash64("x"), "x", "y").toPandas()
    x = np.array(counted["x"].tolist(), float).reshape(len(counted), -1)
    return fit_judge(x, counted["y"].to_numpy(float), counted["n"].to_numpy(np.int64))


def _find(judge: Judge):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

    def spans_of(text: str) -> list[dict]:
        spans = base_spans(text)
        found = [(s, True) for s in spans]
        loose = _apart(candidate_spans(text), spans)
        if loose:
            x = np.array([features(text, s) for s in loose], float)
            scores = judge.trees.predict(x)
            passed = np.flatnonzero(scores >= judge.thresholds[x[:, 0].astype(int)])
            # Of the kinds proposed for one stretch of text the likeliest one counts.
            likeliest: dict[tuple[int, int], int] = {}
            for i in passed[np.argsort(-scores[passed], kind="stable")]:
                likeliest.setdefault((loose[i].start, loose[i].end), i)
            end = 0
            for (start, stop), i in sorted(likeliest.items()):
                if start >= end:
                    found.append((loose[i], False))
                    end = stop
        found.sort(key=lambda f: (KINDS.index(f[0].kind), f[0].start))
        return [s._asdict() | {"base": base} for s, base in found]

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        spans = pa.array([spans_of(t or "") for t in piece.column("text").to_pylist()], kind)
        return pa.RecordBatch.from_arrays([piece.column("doc_id"), spans], ["doc_id", "spans"])

    return work


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for each row of `docs` (doc_id, text).

    `spans` is an array of (kind, start, end, base), by kind as in `KINDS`, then start. Positions
    count code points, end exclusive. Base spans of different kinds may overlap; added ones
    overlap nothing. Null and empty texts have no spans; repeated rows are each searched;
    other columns are ignored. The trees learn from all documents.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    judge = _learn(texts)
    return map_pieces(texts, _find(judge), "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>")


def spans_as_text(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
