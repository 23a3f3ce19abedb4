"""Near-duplicate texts: SuperMinHash signatures, banding, exact verification and union-find.

The similarity of two texts is the Jaccard similarity of their sets of word shingles.

1. Each text is sketched once. SuperMinHash gives every shingle a pseudorandom permutation
   of the signature's positions and its own fraction; the j-th position of the permutation
   gets rank j plus that fraction, and a position keeps its least value. The ranks of one
   shingle differ in all positions, which lowers the variance against independent hashes,
   and ranks are dealt in rising order, so a text stops once all its positions are filled.
2. Texts with equal sets are one class from here on. Each class is a row per band.
3. Every band bucket compares its members with its smallest class id. Pairs whose sketches
   can't belong to similar texts are left out; the others are verified on their full sets,
   and verified links are joined by union-find. That settles most buckets with a number of
   pairs that is linear in their size.
4. Buckets whose other members still lie in several components are compared in blocks of
   bounded size. A block verifies only pairs that it hasn't linked yet and returns the links
   that join components, so its output is linear in its members.

A pair at the similarity threshold shares no band with a probability of about 5e-8 and falls
under the sketch filter with about 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import map_pieces, mix, texts_as_bytes, windows, word_hashes
from lotwise.llm.components import components
from lotwise.session import materialize

POSITIONS, BAND_ROWS = 128, 4
BANDS = POSITIONS // BAND_ROWS
# Of 128 positions, equal ones that a sketch of 4 bits each must show at least. Texts with a
# similarity of 0.8 show 104 on average, with a standard deviation of at most 4.4.
LEAST_EQUAL = 80
BLOCK_ROWS = 2000

_U64 = np.uint64
_GOLDEN = 0x9E3779B97F4A7C15
_LOW_BITS = 0x1111111111111111
SKETCH = "doc_id bigint, n_shingles bigint, set_id string, bands array<bigint>, sketch array<bigint>"


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z.

    A text with fewer words than `width` has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes, at = word_hashes([t.lower() for t in texts])
    sets = []
    for start, end in zip(at[:-1], at[1:]):
        own = hashes[start:end]
        own = np.sort(windows(own, min(width, max(1, len(own)))))
        sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return sets


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """A row of `POSITIONS` values for each set: rank in the upper, fraction in the lower 32 bits."""
    m = POSITIONS
    values = np.full(len(sets) * m, np.iinfo(_U64).max, _U64)
    if not any(map(len, sets)):
        return values.reshape(-1, m)
    element = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order: np.ndarray | None = None
    for rank in range(m):
        draw = mix(element + _U64((rank + 1) * _GOLDEN % (1 << 64)))
        fraction = draw >> _U64(32)
        pick = rank + (((draw & _U64(0xFFFFFFFF)) * _U64(m - rank)) >> _U64(32)).astype(np.int64)
        here = np.arange(len(element))
        position = pick if order is None else order[here, pick]
        np.minimum.at(values, row * m + position, (_U64(rank) << _U64(32)) | fraction)
        filled = (values.reshape(-1, m) >> _U64(32)).max(axis=1) <= rank
        going = ~filled[row]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(m, dtype=np.uint8), (int(going.sum()), 1))
        else:
            order[here, pick] = order[:, rank]
            order = order[going]
            element, row = element[going], row[going]
            continue
        element, row, pick = element[going], row[going], pick[going]
        order[np.arange(len(element)), pick] = 0
    return values.reshape(-1, m)


def _sketches(width: int):
    from hashlib import blake2b

    shifts = np.arange(0, 64, 4, dtype=_U64)

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(texts_as_bytes(piece.column("text")), width)
        values = super_minhash(sets)
        n = len(sets)
        bands = np.tile(np.arange(BANDS, dtype=_U64), (n, 1))
        for i in range(BAND_ROWS):
            bands = mix(bands * _U64(_GOLDEN) + values[:, i::BAND_ROWS])
        short = ((mix(values) & _U64(15)).reshape(n, -1, 16) << shifts).sum(axis=2, dtype=_U64)
        lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [
                piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets], pa.string()),
                lists(bands), lists(short),
            ],
            ["doc_id", "n_shingles", "set_id", "bands", "sketch"],
        )

    return work


def _equal_positions(a: str, b: str) -> Column:
    """How many of the 4-bit positions of two sketches are equal."""
    differ = F.lit(0)
    for i in range(POSITIONS // 16):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        x = x.bitwiseOR(F.shiftright(x, 1))
        x = x.bitwiseOR(F.shiftright(x, 2))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(_LOW_BITS)))
    return F.lit(POSITIONS) - differ


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if percent * max(len(a), len(b)) > 100 * min(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _verify_pairs(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                a, b = (shingle_sets(texts_as_bytes(part.column(c)), width) for c in ("u_text", "v_text"))
                yield part.select(["u", "v"]).filter(pa.array([_similar(x, y, percent) for x, y in zip(a, b)], pa.bool_()))

    return run


def _link_block(width: int, percent: int):
    """The links between components within one block of a bucket, or between two of its blocks."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id").reset_index(drop=True)
        key, (i, j) = rows["band"].iat[0], (rows["i"].iat[0], rows["j"].iat[0])
        sets = shingle_sets([t.encode() for t in rows["text"]], width)
        bands = np.stack(rows["bands"].to_numpy())
        sketch = np.stack(rows["sketch"].to_numpy()).view(_U64)
        own, block = rows["component"].to_numpy(), rows["block"].to_numpy()
        root = {c: c for c in own}

        def find(c):
            while root[c] != c:
                root[c] = c = root[root[c]]
            return c

        links = []
        for x in range(len(rows) - 1):
            y = np.arange(x + 1, len(rows))
            y = y[(own[y] != own[x]) & ((i == j) | (block[y] != block[x]))]
            differ = sketch[y] ^ sketch[x]
            differ |= differ >> _U64(1)
            differ |= differ >> _U64(2)
            y = y[POSITIONS - np.bitwise_count(differ & _U64(_LOW_BITS)).sum(axis=1) >= LEAST_EQUAL]
            # A pair belongs to the first band that it shares.
            shared = bands[y] == bands[x]
            y = y[bands[x][shared.argmax(axis=1)] == key] if len(y) else y
            for other in y:
                a, b = find(own[x]), find(own[other])
                if a != b and _similar(sets[x], sets[other], percent):
                    root[max(a, b)] = min(a, b)
                    links.append((rows["id"].iat[x], rows["id"].iat[other]))
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts linked by a shingle similarity of at least `percent` / 100.

    Takes any table with an integer `doc_id` and `text`; other columns are ignored. Returns
    (doc_id, n_shingles, component_id, kept) for each row, where component_id is the smallest
    doc_id reachable over links and `kept` marks the rows that carry it.

    Texts of white space, empty and null texts have no shingles, and are linked with nothing.
    Rows that repeat a doc_id are each returned; their texts count as texts of that document,
    so links of any of them hold for it. Rows without a doc_id are returned with a null
    component and are kept. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = materialize(map_pieces(texts, _sketches(width), SKETCH))
    named = sketches.where("set_id is not null and doc_id is not null")
    sets = named.groupBy("set_id").agg(F.min("doc_id").alias("id"))
    # One row for each distinct set, under the smallest document that has it.
    classes = materialize(
        named.join(sets, "set_id").where("doc_id = id").dropDuplicates(["set_id"])
        .select("id", "bands", "sketch")
    )
    copies = named.join(sets, "set_id").where("doc_id != id").select(F.col("doc_id").alias("u"), F.col("id").alias("v"))
    members = classes.select("id", F.explode("bands").alias("band"))
    buckets = materialize(
        members.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    )

    crowded = members.join(buckets, "band")
    pairs = crowded.where("id != leader").select(F.col("leader").alias("u"), F.col("id").alias("v")).distinct()
    sketch = classes.select("id", "sketch")
    pairs = pairs.join(sketch.toDF("u", "u_sketch"), "u").join(sketch.toDF("v", "v_sketch"), "v")
    pairs = materialize(pairs.where(_equal_positions("u_sketch", "v_sketch") >= LEAST_EQUAL).select("u", "v").distinct())
    # Texts of the paired classes. A document with several texts has one row for each.
    text = texts.where("text is not null").select(F.col("doc_id").alias("id"), "text").distinct()
    linked = pairs.join(text.toDF("u", "u_text"), "u").join(text.toDF("v", "v_text"), "v")
    links = materialize(linked.mapInArrow(_verify_pairs(width, percent), "u bigint, v bigint"))

    found = materialize(components(links))
    # Buckets in which others than the leader lie in several components.
    placed = crowded.where("n > 2 and id != leader").join(found.toDF("id", "component"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    placed = materialize(placed.select("band", "id", "component", "n"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    rows = placed.join(mixed.select("band"), "band").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "band", "id", "component", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    rows = rows.join(classes.select("id", "bands", "sketch"), "id").join(text, "id")
    late = rows.groupBy("band", "i", "j").applyInPandas(_link_block(width, percent), "u bigint, v bigint")

    final = components(found.toDF("u", "v").unionByName(late).unionByName(copies))
    out = sketches.join(final.withColumnsRenamed({"node": "doc_id"}), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
