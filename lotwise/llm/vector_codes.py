"""Short codes for vectors by product quantisation, computed in whole numbers.

Components are scaled and floored to integers, vectors are cut into equal parts, and each part
gets the number of the nearest entry in the codebook of its position. The codebooks are refined
in rounds over all vectors: a task sends only sums and counts for each entry.

All distances are exact. Integers are split into limbs so small that no product of limbs summed
over a part passes 2^53. The products then run as float64 matrix products, and their sum is put
together again in int64. So codes don't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import dimension
from lotwise.session import materialize

# Integers must stay below this size, so that squared distances fit in int64.
LARGEST = 1 << 28
# Products of two limbs of 20 bits leave room for parts of 2^13 components.
LIMB_BITS = 20


def limbs(x: np.ndarray) -> list[np.ndarray]:
    """`x` as float64 limbs: x = limbs[0] + limbs[1] * 2^LIMB_BITS. One limb where that is enough."""
    if np.abs(x).max(initial=0) < 1 << LIMB_BITS:
        return [x.astype(np.float64)]
    high = x >> LIMB_BITS
    return [(x - (high << LIMB_BITS)).astype(np.float64), high.astype(np.float64)]


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The exact matrix product of two int64 arrays (over leading axes too)."""
    total = np.zeros((), np.int64)
    for i, a in enumerate(limbs(x)):
        for j, b in enumerate(limbs(y)):
            total = total + ((a @ b).astype(np.int64) << (LIMB_BITS * (i + j)))
    return total


def nearest(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each part, and its squared distance.

    x: parts by vectors by components. books: parts by entries by components.
    """
    distance = (books**2).sum(axis=2)[:, None, :] - 2 * products(x, books.transpose(0, 2, 1))
    code = distance.argmin(axis=2)
    return code, np.take_along_axis(distance, code[..., None], axis=2)[..., 0] + (x**2).sum(axis=2)


def _whole(scale: int):
    """Vectors as int32 bytes; those that are null or hold anything but finite numbers are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("vector")))
            lists = batch.column("vector")
            sizes = np.asarray(pc.list_value_length(lists), np.int64)
            values = pc.fill_null(lists.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            finite = np.concatenate(([0], np.cumsum(np.isfinite(values))))
            good = finite[ends] - finite[ends - sizes] == sizes
            whole = np.floor(np.where(np.repeat(good, sizes), values, 0) * scale)
            if np.abs(whole).max(initial=0) >= LARGEST:
                raise ValueError(f"components must be below {LARGEST // scale} in size")
            blob, ends = whole.astype(np.int32).tobytes(), ends * 4
            rows = [blob[e - 4 * n : e] for e, n in zip(ends.tolist(), sizes.tolist())]
            kept = pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(rows, pa.binary())], ["vec_id", "label", "whole"])
            yield kept.filter(pa.array(good))

    return run


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    flat = np.frombuffer(b"".join(batch.column("whole").to_pylist()), np.int32).astype(np.int64)
    return flat.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def _sums(books: np.ndarray):
    """The components' sums and the number of vectors at each entry, once for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            x = _parts(batch, parts)
            at = (nearest(x, books)[0] + np.arange(parts)[:, None] * entries).ravel()
            x = x.reshape(-1, width)
            order = np.argsort(at, kind="stable")
            found, starts, n = np.unique(at[order], return_index=True, return_counts=True)
            if len(found):
                total[found, :width] += np.add.reduceat(x[order], starts, axis=0)
                total[found, width] += n
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["entry", "sums"])

    return run


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the floored mean of the parts nearest to it; unused entries stay."""
    sums = vectors.mapInArrow(_sums(books), "entry bigint, sums array<bigint>")
    cells = sums.select("entry", F.posexplode("sums").alias("place", "value")).groupBy("entry", "place").agg(F.sum("value").alias("value"))
    total = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
    # One row for each number in the codebooks.
    for row in cells.collect():
        total[row.entry, row.place] = row.value
    used = total[:, -1] > 0
    new = books.reshape(len(total), -1).copy()
    new[used] = total[used, :-1] // total[used, -1:]
    return new.reshape(books.shape)


def _encode(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = nearest(_parts(batch, len(books)), books)
            text = code.T.astype(np.uint8).tobytes().hex()
            step = 2 * len(books)
            codes = [text[i : i + step] for i in range(0, len(text), step)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(error.sum(axis=0), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return run


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (parts by entries by components) of `vectors` (vec_id, whole), which all have one length.

    They start as the parts of the `entries` smallest vec_ids; fewer vectors give fewer entries.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "whole").select("whole").limit(entries).toArrow().to_batches()
    books = np.concatenate([_parts(b, parts) for b in first if b.num_rows], axis=1)
    for _ in range(rounds):
        books = refined(vectors, books)
    return books


def compress_vectors(
    vectors: DataFrame, vector: str = "embedding", scale: int = 4096, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for each usable row of `vectors` (vec_id, label, `vector`), and the codebooks.

    `code` has two hex digits for each part, so 256 `entries` at most; `error` is the squared
    distance, in steps of 1 / `scale`, between the vector and what its code stands for. Vectors
    that are null, or hold null or non-finite components, are left out. So are vectors that
    `parts` doesn't divide, and those of another length than the vector of the smallest vec_id. Rows without a vec_id
    come last when codebooks start; repeated rows are coded each. Other columns are ignored. An
    empty table gives an empty result and codebooks without entries.
    """
    own = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), F.col(vector).alias("vector"))
    whole = materialize(own.mapInArrow(_whole(scale), "vec_id bigint, label bigint, whole binary"))
    whole = whole.where((F.length("whole") > 0) & (F.length("whole") % (4 * parts) == 0))
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").select(F.length("whole").alias("size")).first()
    if first is None:
        books = np.zeros((parts, 0, 0), np.int64)
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), books
    whole = whole.where(F.length("whole") == first.size)
    books = learn_codebooks(whole, parts, entries, rounds)
    return whole.mapInArrow(_encode(books), "vec_id bigint, label bigint, code string, error bigint"), books


def with_label_error(coded: DataFrame) -> DataFrame:
    """`coded` with `label_error`, the errors summed over each label; rows without a label share one sum."""
    coded = materialize(coded)
    sums = materialize(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(dimension(sums), F.col("label").eqNullSafe(F.col("_label")), "left").drop("_label")
