"""Vector codes, resampling and toxicity against plain Python, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lotwise.llm import toxicity
from lotwise.llm.resampling import resample
from lotwise.llm.toxicity import score_toxicity
from lotwise.llm.vector_codes import compress_vectors, products, with_label_error

VECTORS = "vec_id bigint, embedding array<float>, label int, code string"


def brute_codes(rows, scale, parts, entries, rounds):
    """Codes, errors and codebooks with Python integers, one part at a time."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    width = len(kept[0][1]) // parts
    codes, errors, books = {i: [] for i, _ in kept}, Counter(), []
    for p in range(parts):
        part = {i: v[p * width : (p + 1) * width] for i, v in kept}
        book = [part[i] for i, _ in kept[:entries]]
        distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        pick = lambda v: min(range(len(book)), key=lambda e: (distance(v, book[e]), e))
        for _ in range(rounds):
            at = {i: pick(v) for i, v in part.items()}
            for e in range(len(book)):
                own = [part[i] for i in part if at[i] == e]
                if own:
                    book[e] = [sum(c) // len(own) for c in zip(*own)]
        for i, v in part.items():
            codes[i].append(pick(v))
            errors[i] += distance(v, book[codes[i][-1]])
        books.append(book)
    return {i: (bytes(c).hex(), errors[i]) for i, c in codes.items()}, books


def test_codes_equal_plain_integers(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice([-1, 1]) * draw.random() ** 3 for _ in range(12)], draw.choice([1, 2, None]), "") for i in range(90)]
    rows += [(100 + i, rows[i][1], 1, "") for i in range(30)]
    odd = [(-1, None, 1, ""), (-2, [math.nan] * 12, 1, ""), (-3, [0.1] * 11 + [None], 2, ""), (-4, [math.inf] + [0.0] * 11, None, "")]
    frame = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    exact = [(r.vec_id, r.embedding) for r in frame.collect()]
    want, books = brute_codes(exact, 4096, 4, 16, 6)
    coded, got_books = compress_vectors(frame, parts=4)
    got = with_label_error(coded).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == 120
    assert got_books.tolist() == books
    sums = Counter()
    for r in got:
        sums[r.label] += r.error
    assert all(r.label_error == sums[r.label] for r in got)


def test_products_are_exact_for_large_integers():
    draw = np.random.default_rng(1)
    x, y = draw.integers(-(2**28), 2**28, (20, 8)), draw.integers(-(2**28), 2**28, (8, 5))
    assert products(x, y).tolist() == [[sum(int(a) * int(b) for a, b in zip(r, c)) for c in y.T] for r in x]


def test_codes_of_few_or_odd_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert with_label_error(compress_vectors(none)[0]).collect() == []
    # Two vectors make two entries, the rows of another length are left out, and repeated rows stay.
    rows = [(2, [1.0] * 8, 1, ""), (1, [0.0] * 8, 1, ""), (2, [1.0] * 8, 1, ""), (5, [0.5] * 16, 1, ""), (6, [], 1, ""), (None, [0.0] * 8, None, "")]
    coded, books = compress_vectors(spark.createDataFrame(rows, VECTORS))
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, "00" * 8, 0), (1, "00" * 8, 0), (2, "01" * 8, 0), (2, "01" * 8, 0)]
    with pytest.raises(Exception, match="components must be below"):
        compress_vectors(spark.createDataFrame([(1, [1e9] * 8, 1, "")], VECTORS))


DOCS = "doc_id bigint, text string, score string, rank int"


def brute_resample(docs, target, buckets, percent, least, seed):
    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % buckets for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    s, t = (Counter(b for text in texts for b in found(text)[1]) for texts in ([d[1] for d in docs], target))
    size = [sum(c.values()) + buckets for c in (s, t)]
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * size[0] / ((s[b] + 1) * size[1])))
    rows = []
    for doc_id, text, *_ in docs:
        words, features = found(text)
        weight = sum(map(gain, features)) // max(1, len(features))
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    fit = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(fit[: len(fit) * percent // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_resampling_equals_plain_python(spark):
    draw = random.Random(3)
    words = ["Über", "the", "The", "x9", "naïve", "of", "ÉTÉ", "end", "a", "b"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "--", "\x00 "]) for _ in range(n))
    docs = [(i, text(draw.choice([1, 19, 20, 21, 60, 400])), "x", 1) for i in range(150)]
    docs += [(200, None, None, None), (201, "", "", 0), (202, " ,. ", "", 0), (203, docs[0][1], "", 0)]
    target = [text(30).upper() for _ in range(9)] + [None, ""]
    got = resample(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame([(t,) for t in target], "text string"), buckets=300)
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()) == brute_resample(docs, target, 300, 25, 20, 7)


def test_resampling_of_odd_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resample(none, none).collect() == []
    same = spark.createDataFrame([(1, "w " * 30, "", 0)] * 4 + [(None, "w " * 30, "", 0)] * 4, DOCS)
    ranks = [r["rank"] for r in resample(same, none).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 8


def test_toxicity_of_held_out_documents(spark):
    """Made-up words stand for insults: 'grobb' alone, and 'such dolt' or 'such a dolt' but never 'dolt'."""
    draw = random.Random(5)
    docs, toxic = [], {}
    for i in range(1500):
        words = [f"w{draw.randrange(200)}" for _ in range(draw.randrange(5, 60))]
        kind = i % 6
        bad = {0: ["GROBB!"], 1: ["such", "dolt"], 2: ["such", "a", "dolt"], 3: ["dolt"], 4: ["such"]}.get(kind, [])
        at = draw.randrange(len(words))
        docs.append((i, " ".join(words[:at] + bad + words[at:]), "", 0))
        toxic[i] = int(kind < 3)
    labels = spark.createDataFrame([(i, t, "") for i, t in toxic.items()] + [(None, 1, ""), (3, None, "")], "doc_id bigint, toxic int, text string")
    got = score_toxicity(spark.createDataFrame(docs, DOCS), labels).collect()
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {i for i in toxic if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == toxic[r.doc_id] for r in held) > 0.93 * len(held)


def test_toxicity_of_odd_tables(spark):
    none, no_labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id bigint, toxic int")
    assert score_toxicity(none, no_labels).collect() == []
    rows = spark.createDataFrame([(None, None, "", 0), (1, "", "", 0), (1, "", "", 0), (2, "long " * 300_000, "", 0)], DOCS)
    assert [(r.score, r.predicted) for r in score_toxicity(rows, no_labels).collect()] == [(0.0, 0)] * 4
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0)], "doc_id bigint, toxic int")
    assert all(0 < r.score < 1 for r in score_toxicity(rows, labels).collect())


def test_features_are_words_pairs_and_skips():
    places, owner = toxicity.hashed([b"One two, THREE", b"", b"one", b"one x three"])
    per = [set(places[owner == i].tolist()) for i in range(4)]
    assert list(map(len, per)) == [6, 0, 1, 6] and per[2] < per[0]
    # 'one', 'three' and the pair of them with a word between.
    assert len(per[0] & per[3]) == 3
