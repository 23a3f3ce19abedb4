"""Mixing, sharding, text scores and the whole pipeline."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from lotwise.llm import attention, language_model
from lotwise.llm.language_model import score_texts
from lotwise.llm.mixing import BLOCK_WORDS, mix_documents, source_targets, taken_words
from lotwise.llm.shards import shard_documents

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def brute_targets(sizes, weights, share, most):
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    left, target, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets(spark):
    draw = random.Random(1)
    for _ in range(4):
        sizes = {f"s{i}": draw.choice([1, 10, 100, 1000]) * draw.randrange(1, 9) for i in range(7)}
        rows = spark.createDataFrame([*sizes.items()], "source string, source_size bigint")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        assert got == pytest.approx(brute_targets(sizes, (5, 2, 1), 1.5, 2.0))


def documents(n=240):
    draw = random.Random(8)
    rows = []
    for i in range(n):
        source = draw.choice(["hot"] * 4 + ["b", "c", "d", None])
        text = draw.choice(["", None, " "]) if i % 40 == 0 else " ".join(f"w{draw.randrange(500)}" for _ in range(draw.choice([3, 60, 200, 2000])))
        rows.append((i, text, "en", source, 0))
    return rows + rows[:20] + [(None, "no id here", None, "hot", 0)]


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    rows = [tuple(r) for r in taken_words(docs).collect()]
    assert len(rows) == 261 and sorted(rows, key=str) == sorted((tuple(r) for r in taken_words(docs.repartition(5)).collect()), key=str)
    taken, target = defaultdict(int), {}
    for _, size, source_size, goal, took in rows:
        assert 0 <= took <= 2 * size
        taken[source_size] += took
        target[source_size] = goal
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and len(target) == 5
    mixed = mix_documents(docs).collect()
    assert sum(len((r.text or "").split()) for r in mixed) == sum(taken.values())
    whole = Counter(t for _, t, *_ in documents())
    assert all(r.text in whole or len(r.text.split()) <= 2000 for r in mixed) and BLOCK_WORDS < 2000
    assert taken_words(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, f"text {i % 37}" if i % 3 == 0 else f"own {i}", "en", "s", 0) for i in range(500)] + [(1, None, None, None, 0)] * 3
    got = shard_documents(spark.createDataFrame(rows, DOCS), 8).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert len(got) == 503 and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) and len(s) in (62, 63) for s in slots.values())
    groups = [zlib.crc32(f"text {i}".encode()) for i in range(37)]
    assert sum(len(shards[g]) > 1 for g in groups) <= 3
    # A group larger than a shard fills more than one.
    same = spark.createDataFrame([(i, "same", None, None, 0) for i in range(41)], DOCS)
    assert Counter(r.shard for r in shard_documents(same, 4).collect()) == {0: 11, 1: 10, 2: 10, 3: 10}
    assert shard_documents(same.limit(0), 4).count() == 0


def test_groups_find_shards_with_room(spark):
    # A third of the rows is one group; others of less than half a shard each are many.
    texts = ["large"] * 2000 + [f"text {i % 40}" for i in range(40 * 60)] + [f"own {i}" for i in range(1600)]
    got = shard_documents(spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS), 40).collect()
    shards = defaultdict(set)
    for r in got:
        shards[texts[r.doc_id]].add(r.shard)
    assert len(shards["large"]) == 14 and all(len(shards[f"text {i}"]) == 1 for i in range(40))
    assert set(Counter(r.shard for r in got).values()) == {150}


def test_attention_learns_and_scores_each_token_once():
    draw = np.random.default_rng(0)
    # Each token is followed by the next but one, with some noise.
    tokens = (np.arange(6000) * 2 % 100 + 5) * (draw.random(6000) < 0.9) + 3
    starts = np.array([0, 5, 5, 37, 6000])
    rows, text = attention.windows_of(tokens, starts)
    assert (np.bincount(text, (rows[:, attention.STRIDE + 1 :] >= 0).sum(axis=1), 4) == np.diff(starts)).all()
    new = attention.new_weights(np.ones(1000))
    before = attention.token_scores(new, rows).sum()
    trainer = attention.Trainer(new)
    for _ in range(40):
        trainer.learn(rows[:150])
    assert attention.token_scores(trainer.weights, rows[150:]).sum() > 0.5 * before * len(rows[150:]) / len(rows)
    # Scores are log probabilities: over all outcomes of one token they sum to one.
    every = np.repeat(rows[50:51], 1000, axis=0)
    every[:, attention.STRIDE + 1] = np.arange(1000)
    assert (10.0 ** attention.token_scores(trainer.weights, every)[:, 0]).sum() == pytest.approx(1, abs=1e-3)


def test_context_tells_rare_tokens_apart():
    # Two of the rarest tokens, equally frequent, each follow a token of their own.
    draw = np.random.default_rng(1)
    tokens = np.array([[700, 900], [701, 901]])[draw.integers(0, 2, 3000)].ravel()
    rows, _ = attention.windows_of(tokens, np.array([0, len(tokens)]))
    trainer = attention.Trainer(attention.new_weights(np.ones(1000)))
    for _ in range(100):
        trainer.learn(rows)
    follows = attention.token_scores(trainer.weights, rows)[rows[:, attention.STRIDE + 1 :] >= 900]
    assert 10 ** follows.mean() > 0.8


def test_every_training_text_teaches_the_attention_model(spark, monkeypatch):
    read, train = spark.sparkContext.accumulator(0), language_model._train

    def counted(*arguments):
        run = train(*arguments)

        def count(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        return lambda batches: run(count(batches))

    monkeypatch.setattr(language_model, "_train", counted)
    score_texts(spark.createDataFrame([(i, f"text {i}", None, None, 0) for i in range(6000)], DOCS))
    training = sum(zlib.crc32(str(i).encode()) % 7 != 2 for i in range(6000))
    assert read.value == language_model.ROUNDS * training


def test_text_scores(spark):
    rows = documents()
    got = score_texts(spark.createDataFrame(rows, DOCS)).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    words = lambda t: (t or "").lower().split()
    counts = Counter(w for i, t, *_ in rows if not held(i) for w in [*words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    want = Counter()
    for i, t, *_ in rows:
        own = [*words(t), None]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        want[i, held(i), len(own), sum(counts[w] > 0 for w in own), total, round(base, 4)] += 1
    assert Counter((*r[:5], round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert score_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_pipeline_on_odd_rows(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").limit(120).collect()
    rows = [tuple(r) for r in rows] + [tuple(rows[3])] * 2 + [(None, rows[5].text + " more", None, None, None), (None, None, None, None, None), (900, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs.write.parquet(path := f"{tmp_path}/{name}")
        docs = spark.read.parquet(path)
        assert docs.count() > 0 and (name == "shards" or docs.columns == corpus_pipeline.COLUMNS), name
        if name == "near duplicates":
            assert docs.groupBy("text").count().where("count > 1").count() == 0
    empty = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_documents_that_share_an_id_keep_their_own_texts(spark):
    a, b = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    docs = spark.createDataFrame([(3, a, "en", "s", 1), (7, a, "en", "s", 1), (7, b, "en", "s", 1), (7, b, "en", "s", 1)], DOCS)
    assert sorted(r.text for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()) == [a, b]
