"""Arrow batches of texts for the operators that work on bytes inside tasks.

An operator that needs Python gets its rows as Arrow batches. A batch is cut into pieces of
bounded text size first, so the memory of a task doesn't depend on how long its texts are
(a single text larger than a piece is a piece of its own).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 20

# ASCII white space, the only characters that separate words: space and \t \n \v \f \r.
SPACES = b" \t\n\x0b\x0c\r"

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def map_pieces(
    df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text: str = "text", size: int = PIECE_BYTES
) -> DataFrame:
    """`work` applied to the rows of `df` in pieces of about `size` bytes of the column `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, size):
                yield work(piece)

    return df.mapInArrow(run, schema)


def pieces(batch: pa.RecordBatch, text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // size)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least `n` of each."""
    if len(_POWERS[0]) < n:
        size = max(n, 2 * PIECE_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, _U64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


_POWERS = [np.ones(1, _U64), np.ones(1, _U64)]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of `texts` in order, and where each text's words start.

    A word is a run of bytes other than ASCII white space. Its hash is a polynomial over its
    bytes, read off prefix sums of the whole buffer, so no word becomes a Python object.
    """
    buffer = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[buffer]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    power, inverse = _powers(len(buffer))
    sums = np.cumsum((buffer.astype(_U64) + _U64(1)) * power[: len(buffer)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts] + (ends - starts).astype(_U64))
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` consecutive words; as many as start in `hashes`."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = np.full(n, width, _U64)
    for i in range(width):
        out = out * _U64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mix(out)
