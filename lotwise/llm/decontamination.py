"""Benchmark decontamination: find passages of test items in training texts and cut them out.

Every window of consecutive words of a test item is a phrase. Each task indexes its share of
the training texts, a shard at a time, in an FM-index and searches all phrases in it at once.
A phrase can only occur in a stretch of words that the benchmark uses, at least as long as the
shortest phrase, so the index leaves out the words between such stretches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import map_pieces, texts_as_bytes
from lotwise.llm.fm_index import FMIndex
from lotwise.session import materialize

# Words are runs of ASCII letters and digits and of any characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_ASCII = "".join(c.lower() if c.isalnum() else " " for c in map(chr, range(128)))
_FOLD = _ASCII.encode() + bytes(range(128, 256))

SHARD_BYTES = 4 << 20
# Test items searched in one pass: their text on the driver and in each task.
BLOCK_BYTES = 16 << 20

HITS = (
    "doc_id bigint, text string, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


@dataclass
class Phrases:
    """The distinct windows of a block of test items, as rows of word ids, and their items."""

    vocabulary: dict[bytes, int]
    rows: np.ndarray
    items: list[list[str]]
    shortest: int


def phrases_of(items: list[tuple[str | None, str | None]], width: int) -> Phrases:
    """Windows of `width` words; an item of fewer words is one window. Items without an id are not named."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of((text or "").encode())]
        for i in range(max(1, len(ids) - width + 1) if ids else 0):
            found.setdefault(tuple(ids[i : i + width]), set()).update([] if item is None else [item])
    rows = np.full((len(found), width), -1, np.int64)
    for row, phrase in zip(rows, found):
        row[width - len(phrase) :] = phrase
    return Phrases(vocabulary, rows, [sorted(x) for x in found.values()], min(map(len, found), default=1))


def _search(phrases: Phrases):
    length = (phrases.rows >= 0).sum(axis=1)

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = [words_of(t) for t in texts_as_bytes(piece.column("text"))]
        # One 0 stands before each text and after the last; 0 is also any word that no item uses.
        at = np.cumsum([1, *(len(w) + 1 for w in words)])
        ids = np.zeros(at[-1], np.int64)
        for w, start in zip(words, at):
            ids[start : start + len(w)] = np.fromiter(map(phrases.vocabulary.get, w, repeat(0)), np.int64, len(w))
        known = np.diff((ids > 0).astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
        long = ends - starts >= phrases.shortest
        starts, sizes = starts[long], (ends - starts)[long] + 1
        covered, items = np.zeros(len(ids) + 1, np.int64), [set() for _ in words]
        if len(starts) and len(phrases.rows):
            # The stretches, each with the 0 after it.
            place = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            phrase, found = FMIndex(np.where(place < len(ids), ids[np.minimum(place, len(ids) - 1)], 0)).find(phrases.rows)
            found = place[found]
            np.add.at(covered, found, 1)
            np.add.at(covered, found + length[phrase], -1)
            for text, p in {*zip((np.searchsorted(at, found, "right") - 1).tolist(), phrase.tolist())}:
                items[text].update(phrases.items[p])
        hit = np.cumsum(covered)[:-1] > 0
        spans = []
        for i, old in enumerate(piece.column("spans").to_pylist()):
            own = hit[at[i] : at[i] + len(words[i])].copy()
            for span in old or []:
                own[span["start"] : span["end"]] = True
            edge = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).tolist() if own.any() else []
            spans.append([{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2])])
            items[i].update(piece.column("items")[i].as_py() or [])
        return pa.RecordBatch.from_arrays(
            [
                piece.column("doc_id"), piece.column("text"), pa.array([len(w) for w in words], pa.int64()),
                pa.array(spans, _SPANS), pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ],
            ["doc_id", "text", "n_words", "spans", "items"],
        )

    return work


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Words of each text that lie inside an occurrence of a test phrase.

    docs (doc_id, text), benchmark (item_id, text). Returns (doc_id, text, n_words, spans,
    items) for each row: `spans` are the merged hit runs as word numbers, end exclusive, and
    `items` the sorted ids of the items with phrases in the text. Null and empty texts have
    no words; null and empty items have no phrases; repeated rows are each searched; an empty
    benchmark hits nothing. Other columns are ignored.

    The benchmark is searched in blocks of bounded size, one pass over the texts for each.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text",
        F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("spans"), F.lit(None).cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = phrases_of([tuple(row) for row in own.collect()], width)
        found = map_pieces(found, _search(phrases), HITS, size=SHARD_BYTES)
        if block < blocks - 1:
            found = materialize(found)
    return found


def _without(text: str | None, spans: list | None) -> str | None:
    if not spans:
        return text
    ends = [m.span() for m in WORD.finditer(text)]
    kept, last = [], 0
    for span in spans:
        kept.append(text[last : ends[span["start"]][0]])
        last = ends[span["end"] - 1][1]
    return "\n".join(part for part in [*(k.strip() for k in kept), text[last:].strip()] if part)


def cut_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """`docs` without the passages they share with the benchmark, as (doc_id, text, cut).

    The text around a cut is joined by a line break. Texts without a hit stay as they are.
    """

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        texts = [_without(t, s) for t, s in zip(piece.column("text").to_pylist(), piece.column("spans").to_pylist())]
        cut = [bool(s) for s in piece.column("spans").to_pylist()]
        return pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(texts, pa.string()), pa.array(cut)], ["doc_id", "text", "cut"])

    return map_pieces(find_passages(docs, benchmark, width), work, "doc_id bigint, text string, cut boolean")
