"""Scores of texts under two language models learned from the corpus.

The first is a smoothed count of words. The second is a causal self-attention model over
subword ids (see `attention`). Both leave out the held-out documents, so their scores there
show how well the models do on unseen texts.

- Words are counted over all training texts. Words with at least a `HEAD_WORDS`-th of all
  tokens number `HEAD_WORDS` at most, so those counts go to every task. Rarer words of each text
  are joined with the table of counts.
- Subword frequencies come from the same table, so each distinct word is split once.
- The attention model trains in the tasks, each on its share of the training texts, and the
  weights are averaged. All training texts pass through it, `ROUNDS` times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm import attention
from lotwise.llm.batches import map_pieces, pieces, texts_as_bytes, word_hashes
from lotwise.llm.subwords import read_vocabulary, subwords, vocabulary_size
from lotwise.session import materialize

HEAD_WORDS = 1_000_000
PIECE = 2 << 20
ROUNDS = 1
# Weights travel between tasks in blocks of so many.
WEIGHT_BLOCK = 4096


def _distinct_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, their hashes, each word's number in that list, and where each text's words start."""
    hashes, at = word_hashes(texts)
    words = b"\n".join(texts).split()
    own, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    return [words[i] for i in first.tolist()], own, place, at


def _count(piece: pa.RecordBatch) -> pa.RecordBatch:
    words, _, place, _ = _distinct_words([t.lower() for t in texts_as_bytes(piece.column("text"))])
    return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(np.bincount(place, minlength=len(words)))], ["word", "n"])


def _split(ranks: bytes):
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = texts_as_bytes(piece.column("word"))
        ids, starts = subwords(words, ranks)
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(word_hashes(words)[0].view(np.int64)), piece.column("n"), lists], ["word", "n", "ids"])

    return work


def _token_rows(texts: list[bytes], ranks: bytes):
    """Subword ids of whole texts, -1 for each end, with starts; and their distinct words."""
    words, hashes, place, at = _distinct_words(texts)
    ids, starts = subwords(words, ranks)
    sizes = np.diff(starts)[place]
    total = np.concatenate(([0], np.cumsum(sizes)))
    # Text i comes after i ends.
    begin = total[at] + np.arange(len(at))
    tokens = np.full(begin[-1], -1, np.int32)
    to = np.arange(len(sizes)) * 0 + np.repeat(np.arange(len(texts)), np.diff(at))
    within = np.arange(total[-1]) - np.repeat(total[:-1], sizes)
    tokens[np.arange(total[-1]) + np.repeat(to, sizes)] = ids[np.repeat(starts[:-1][place], sizes) + within]
    return tokens, begin, hashes, place, at


def _train(weights: attention.Weights, numbers: np.ndarray, ranks: bytes):
    """The weights that each task learns, in blocks, with the number of batches behind them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = attention.Trainer(weights)
        for batch in batches:
            for piece in pieces(batch, "text"):
                tokens, begin, *_ = _token_rows([t.lower() for t in texts_as_bytes(piece.column("text"))], ranks)
                rows, _ = attention.windows_of(np.where(tokens < 0, attention.END, numbers[tokens]), begin)
                rows = rows[np.random.default_rng(len(rows)).permutation(len(rows))]
                for start in range(0, len(rows), attention.BATCH_WINDOWS):
                    trainer.learn(rows[start : start + attention.BATCH_WINDOWS])
        if trainer.steps:
            values = attention.flat(trainer.weights)
            blocks = [values[i : i + WEIGHT_BLOCK].tobytes() for i in range(0, len(values), WEIGHT_BLOCK)]
            columns = [np.arange(len(blocks)), blocks, np.full(len(blocks), trainer.steps)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "weights", "steps"])

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each block's weights by steps."""
    sums: dict[int, tuple[np.ndarray, int]] = {}
    for batch in batches:
        for block, weights, steps in zip(*(batch.column(c).to_pylist() for c in ("block", "weights", "steps"))):
            total, n = sums.get(block, (0.0, 0))
            sums[block] = total + np.frombuffer(weights, np.float32).astype(np.float64) * steps, n + steps
    if sums:
        means = [(total / n).astype(np.float32).tobytes() for total, n in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int64()), pa.array(means, pa.binary())], ["block", "weights"])


def _fit(training: DataFrame, weights: attention.Weights, numbers: np.ndarray, ranks: bytes) -> attention.Weights:
    for _ in range(ROUNDS):
        learned = training.select("text").mapInArrow(_train(weights, numbers, ranks), "block bigint, weights binary, steps bigint")
        blocks = learned.repartition("block").mapInArrow(_average, "block bigint, weights binary").collect()
        if blocks:
            weights = attention.unflat(np.frombuffer(b"".join(r.weights for r in sorted(blocks, key=lambda r: r.block)), np.float32), weights)
    return weights


SCORES = (
    "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, logs double, score double, rare array<bigint>"
)


def _score(weights: attention.Weights, numbers: np.ndarray, head: tuple[np.ndarray, np.ndarray], ranks: bytes):
    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        tokens, begin, hashes, place, at = _token_rows([t.lower() for t in texts_as_bytes(piece.column("text"))], ranks)
        rows, text = attention.windows_of(np.where(tokens < 0, attention.END, numbers[tokens]), begin)
        n = piece.num_rows
        score = np.bincount(text, attention.token_scores(weights, rows).sum(axis=1, dtype=np.float64), n)

        known, logs = head
        nearest = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        found = known[nearest] == hashes if len(known) else np.zeros(len(hashes), bool)
        log = np.where(found, logs[nearest], 0.0) if len(known) else np.zeros(len(hashes))
        owner = np.repeat(np.arange(n), np.diff(at))
        rare = ~found[place]
        cuts = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=n))))
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[place[rare]].view(np.int64)))
        columns = [np.diff(at) + 1, np.bincount(owner[~rare], minlength=n), np.bincount(owner, log[place], n), score]
        return pa.RecordBatch.from_arrays(
            [piece.column("row"), piece.column("doc_id"), piece.column("held_out"), *map(pa.array, columns), lists],
            ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare"],
        )

    return work


def score_texts(docs: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row of `docs`.

    docs has doc_id and text; the texts are read whole, with A-Z as a-z. A text's tokens are its
    words and one end. Held out are the documents with crc32(doc_id) mod 7 = 2; rows without a
    doc_id train. base_score sums log10((c + 1) / (N + V + 1)) over the tokens, with c a token's
    count, N all and V the distinct training tokens; n_known counts tokens with c > 0. `score` is
    the attention model's log10 probability of the text. Null and empty texts are just an end.
    Repeated rows are each counted and scored. An empty table gives an empty result.

    `vocabulary` is a rank file of byte pairs (see `subwords.read_vocabulary`).
    """
    ranks = vocabulary or read_vocabulary()
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), held_out.alias("held_out"), "text")
    training = texts.where("not held_out")
    counted = map_pieces(training.select("text"), _count, "word binary, n bigint", size=PIECE)
    counts = materialize(map_pieces(counted.groupBy("word").agg(F.sum("n").alias("n")), _split(ranks), "word bigint, n bigint, ids array<int>", text="word"))
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words + ends, distinct + (ends > 0)

    # As many rows as the vocabulary of subwords at most.
    frequency = np.zeros(vocabulary_size(ranks))
    for i, n in counts.select(F.explode("ids").alias("i"), "n").groupBy("i").agg(F.sum("n")).toLocalIterator():
        frequency[i] = n
    numbers = attention.token_numbers(frequency)
    weights = attention.new_weights(np.concatenate(([ends], np.sort(frequency)[::-1])))
    weights = _fit(training, weights, numbers, ranks)

    common = F.col("n") * HEAD_WORDS >= total
    frequent = counts.where(common).select("word", "n").toArrow()
    keys = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    head = keys[order], np.log10(frequent.column("n").to_numpy()[order] + 1.0)
    scored = materialize(map_pieces(texts, _score(weights, numbers, head, ranks), SCORES, size=PIECE))

    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(~common).select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    base = F.col("logs") + zero("more_logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + kinds + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("more") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score",
    )
