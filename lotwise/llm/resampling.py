"""Documents drawn by how much they resemble a target text collection.

Words and word pairs are hashed to buckets. A bucket's gain is the log ratio of its share in the
target to its share in the corpus, and a document weighs the mean gain of its features. Adding
Gumbel noise to the weights and taking the highest scores draws documents without replacement,
with odds by their weights.

Texts are cut into words by Arrow kernels and kept as numbers of a dictionary. Pairs are made
from shifted numbers, and each distinct word and pair is hashed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import map_pieces, pieces
from lotwise.llm.running import running_total
from lotwise.session import materialize

# ASCII characters that separate words, after A-Z have become a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PIECE = 4 << 20


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words, then of all pairs, of `texts`; each one's text; and the words by text."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")), SEPARATORS)
    flat = pc.list_flatten(split)
    filled = np.asarray(pc.greater(pc.binary_length(flat), 0))
    owner = np.asarray(pc.list_parent_indices(split), np.int64)[filled]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    words, numbers = coded.dictionary.cast(pa.binary()).to_pylist(), np.asarray(coded.indices, np.int64)

    near = owner[1:] == owner[:-1]
    pairs = (numbers[:-1] * len(words) + numbers[1:])[near]
    distinct, place = np.unique(pairs, return_inverse=True)
    opened = [crc32(w + b" ") for w in words]
    left, right = distinct // max(1, len(words)), distinct % max(1, len(words))
    single = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
    double = np.fromiter((crc32(words[b], opened[a]) for a, b in zip(left.tolist(), right.tolist())), np.int64, len(distinct)) % buckets
    found = np.concatenate([single.take(numbers), double.take(place)])
    return found, np.concatenate([owner, owner[1:][near]]), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of `texts` (text) fall into each bucket. A task sends one row for each bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text", PIECE):
                total += np.bincount(feature_buckets(piece.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares in `target` and `corpus`, floored."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        found, owner, words = feature_buckets(piece.column("text"), len(gains))
        n = np.bincount(owner, minlength=piece.num_rows)
        order = np.argsort(owner, kind="stable")
        sums = np.concatenate(([0], np.cumsum(gains.take(found[order]))))
        ends = np.cumsum(n)
        weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
        return pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, (words, n, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return work


def resample(
    docs: DataFrame, target: DataFrame, buckets: int = 10_000, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for each row of `docs` (doc_id, text).

    `target` has the texts to resemble. `percent` of the documents with at least `min_words`
    words are drawn and ranked from 1 by score; the others have no rank. Equal scores go by the
    smaller doc_id. Weights and scores are in thousandths. The noise depends on `seed` and
    doc_id alone; rows without a doc_id share one noise. Null texts count as empty and weigh 0.
    Repeated rows are counted, scored and ranked each. Other columns are ignored. An empty
    table gives an empty result; without target texts, rare words weigh most.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    weighed = map_pieces(own, _weigh(gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint", size=PIECE)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")
    scored = materialize(weighed.withColumn("score", score))

    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100
    # Scores are whole numbers in a range that doesn't grow with the corpus, so each is a part of its own.
    ranked = running_total(
        scored.withColumn("all", F.lit(0)), "all", (-F.col("score")).cast("int"), [F.col("doc_id").asc_nulls_last(), "n_features"], fit.cast("bigint"), "before"
    )
    rank = F.when(fit & (F.col("before") < drawn), F.col("before") + 1)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
