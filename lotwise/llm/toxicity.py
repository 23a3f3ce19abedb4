"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

A text's features are its distinct words, pairs of neighbouring words, and pairs with one word
between them, each hashed to one of `FEATURES` places. The model learns online (FTRL-proximal):
every place has a learning rate of its own, and an L1 penalty keeps places at zero that tell
nothing. What is left is small enough to travel with the tasks that score all texts.

Learning is a single pass of one task over a bounded sample of labelled texts, in random order
and repeated `EPOCHS` times. The task holds the model only; the texts stream through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import map_pieces, texts_as_bytes, windows, word_hashes
from lotwise.session import materialize

FEATURES = 1 << 20
EPOCHS = 4
# Labelled documents to learn from at most.
SAMPLE = 16_000
RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 4.0, 0.1

# A-Z as a-z; ASCII characters other than letters and digits separate words.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The places of all features of `texts`, repeats included, and the text that each is from."""
    words, at = word_hashes([t.translate(_WORDS) for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    skipping = np.column_stack([words[:-2], words[2:]]).ravel()
    found, of = [words], [owner]
    for distance, pairs in ((1, windows(words, 2)), (2, windows(skipping, 2)[::2] + np.uint64(1))):
        near = owner[distance:] == owner[:-distance]
        found.append(pairs[near])
        of.append(owner[distance:][near])
    return ((np.concatenate(found) >> np.uint64(20)) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(of)


def distinct(places: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct places in order, and where each text's start (with the end)."""
    keys = np.unique(owner * FEATURES + places)
    return keys % FEATURES, np.searchsorted(keys, np.arange(texts + 1) * FEATURES)


class Learner:
    """FTRL-proximal logistic regression over sets of places. The last weight is the bias."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + L2)

    def learn(self, places: np.ndarray, toxic: int) -> None:
        at = np.append(places, FEATURES)
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - toxic
        n = self.n[at]
        self.n[at] = n + error * error
        self.z[at] += error - (np.sqrt(self.n[at]) - np.sqrt(n)) / RATE * w


def _featurise(piece: pa.RecordBatch) -> pa.RecordBatch:
    places, starts = distinct(*hashed(texts_as_bytes(piece.column("text"))), piece.num_rows)
    blob, cuts = places.astype(np.int32).tobytes(), (starts * 4).tolist()
    rows = pa.array([blob[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([piece.column("order"), piece.column("toxic"), rows], ["order", "toxic", "places"])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learner = Learner()
    for batch in batches:
        for places, toxic in zip(batch.column("places").to_pylist(), batch.column("toxic").to_pylist()):
            learner.learn(np.frombuffer(places, np.int32), toxic)
    if learner.n.any():
        weights = learner.weights()
        used = np.append(np.flatnonzero(weights[:-1]), FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["place", "weight"])


def fit(training: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places and their weights, learned from `training` (order, text, toxic); empty without rows."""
    rows = map_pieces(training, _featurise, "order bigint, toxic int, places binary")
    rows = materialize(rows.repartition(1).sortWithinPartitions("order", "toxic", "places"))
    repeated = rows
    for _ in range(EPOCHS - 1):
        repeated = repeated.unionAll(rows)
    learned = repeated.coalesce(1).mapInArrow(_learn, "place bigint, weight double").toArrow()
    return learned.column("place").to_numpy(), learned.column("weight").to_numpy()


def _score(places: np.ndarray, weights: np.ndarray):
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        table = np.zeros(FEATURES + 1)
        table[places] = weights
        found, owner = hashed(texts_as_bytes(piece.column("text")))
        # Most places weigh nothing, so few are left to be told apart.
        counts = table[found] != 0
        found, starts = distinct(found[counts], owner[counts], piece.num_rows)
        sums = np.concatenate(([0.0], np.cumsum(table[found])))
        score = 1 / (1 + np.exp(-np.clip(np.diff(sums[starts]) + table[FEATURES], -500, 500)))
        columns = [piece.column("doc_id"), piece.column("held_out"), pa.array(score if len(places) else np.zeros(len(score)))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score"])

    return work


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: crc32 of the id as text is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of `docs` (doc_id, text).

    labels: (doc_id, toxic), 1 for toxic. The model learns from the texts of up to `sample` labelled
    documents, picked by a hash of their ids, and scores every whole text from 0 to 1; `predicted`
    is 1 from a score of 0.5 on. Held-out documents are never learned from. Rows of `labels`
    without an id or a label are ignored, and a document labelled both ways counts as toxic. Null texts
    count as empty. Repeated rows are scored each. Other columns are ignored. Without any label to learn
    from, all scores are 0. An empty table gives an empty result.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = materialize(known.where(~held_out(F.col("doc_id"))).withColumn("order", order).orderBy("order", "doc_id").limit(sample))
    weights = fit(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("order", "text", "toxic"))
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    scored = map_pieces(own, _score(*weights), "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
