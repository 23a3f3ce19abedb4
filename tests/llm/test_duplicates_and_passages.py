"""Near duplicates, components and benchmark passages against brute-force versions."""

import random
import re

import numpy as np
import pytest

from lotwise.llm.components import components
from lotwise.llm.decontamination import cut_passages, find_passages
from lotwise.llm.fm_index import FMIndex
from lotwise.llm.near_duplicates import near_duplicates, shingle_sets, super_minhash

DOCS = "doc_id bigint, text string, band string, n int"


def text_of(draw, words, vocabulary=400):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def edited(draw, text, edits):
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
    return " ".join(words)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(rows, width, percent):
    parent = {i: i for i, *_ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [(i, shingles(t, width)) for i, t, *_ in rows]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return {i: find(i) for i in parent}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    base = text_of(draw, 160)
    # One large group around the threshold, some of whose members only link through others.
    texts = [base, base.upper()] + [edited(draw, base, draw.randrange(1, 9)) for _ in range(120)]
    texts += [text_of(draw, draw.randrange(1, 80)) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", "ONE", "one two", "straße", "STRAßE", "w " * 30_000, "w " * 20_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, DOCS), width=4).collect()}
    want = brute_components(rows, 4, 80)
    assert got == {i: (len(shingles(t, 4)), want[i], want[i] == i) for i, t, *_ in rows}
    assert 3 < sum(c == 0 for c in want.values()) < 122


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d e f", "", 1), (5, "a b c d e f", "", 1), (None, "a b c d e f", "", 1), (7, "A b c d e f", "", 1)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, DOCS)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(5, 5, True), (5, 5, True), (7, 5, False), (None, None, True)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_signatures_estimate_similarity():
    draw = random.Random(5)
    base = text_of(draw, 900, 10**6)
    a, b = shingle_sets([base.encode(), edited(draw, base, 25).encode()], 5)
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    x, y = super_minhash([a, b])
    assert abs((x == y).mean() - true) < 0.15
    assert (super_minhash([a])[0] == x).all()


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200), (200, 201)]
    got = {(r.node, r.component) for r in components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 140)} | {(200, 200), (201, 200)}


@pytest.mark.parametrize("seed", range(4))
def test_index_finds_every_occurrence(seed):
    draw = np.random.default_rng(seed)
    text = np.append(draw.integers(0, 3, 300), 0)
    phrases = np.array([[-1, -1, 1], [-1, 1, 2], [1, 1, 1], [2, 1, 2], [9, 1, 2], [-1, -1, 9]])
    found = sorted(zip(*(x.tolist() for x in FMIndex(text).find(phrases))))
    want = []
    for i, phrase in enumerate(phrases):
        own = phrase[phrase >= 0]
        want += [(i, k) for k in range(len(text)) if (text[k : k + len(own)].tolist() == own.tolist())]
    assert found == sorted(want)


def test_passages_equal_brute_force(spark):
    draw = random.Random(9)
    items = [(i, text_of(draw, 25, 60)) for i in range(8)] + [(8, "short item here"), (9, None), (10, ""), (None, text_of(draw, 12)), (3, text_of(draw, 14))]
    texts = [None, "", "--", "Short ITEM, here!"]
    for _ in range(60):
        passage = (draw.choice(items)[1] or "").split()[draw.randrange(4) :]
        texts.append(text_of(draw, 30, 60) + ". " + ", ".join(passage) + "\n" + text_of(draw, 5, 60))
    words = lambda t: re.findall(r"[0-9a-z]+", (t or "").lower())
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs, bench = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    hits = 0
    for row in find_passages(docs, bench).collect():
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for phrase, names in windows.items():
            for i in range(len(own) - len(phrase) + 1):
                if tuple(own[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= names
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit
        assert row["items"] == sorted(found - {"None"}) and row.n_words == len(own)
        hits += bool(hit)
    assert hits > 30
    left = cut_passages(docs, bench)
    assert {r.doc_id for r in left.where("cut").collect()} == {r.doc_id for r in find_passages(docs, bench).where("size(spans) > 0").collect()}
    again = find_passages(left.select("doc_id", "text"), bench.where("item_id < 8"))
    assert again.where("size(spans) > 0").count() == 0
    assert find_passages(docs, bench.limit(0)).where("size(spans) > 0").count() == 0
