"""Quality rules: repetition and length limits, and divergence from a language's usual text.

Each text gives two histograms in one pass: shares of character classes, and shares of common
function words among its words. The corpus itself supplies the references: the mean
histograms of each language's documents, over all that pass the repetition and length limits.
A label with few documents gives no reference, as odd texts under a label of their own would
then be measured by themselves. A text whose
Jensen-Shannon distance to the nearest reference is too large is rejected. Histograms of few
words are noisy, so texts below a minimum length are judged by the length rule alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import SPACES, map_pieces, texts_as_bytes, windows, word_hashes
from lotwise.session import materialize

SYMBOLS = b"#*$%&|<>"
# Frequent function words of the corpus languages (English, German, Spanish, French).
COMMON_WORDS = (
    "the and of in to is that for with on as are was it be by this an or from at which not have "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch einer "
    "que el los las por con una su para al lo como del y se no "
    "le la les et des du en dans est pour qui une sur pas au plus par sont"
).split()

# Character classes: lower-case, upper-case, digits, white space, sentence marks, symbols,
# other ASCII, characters beyond ASCII; the last class holds continuation bytes of UTF-8.
CHARACTER_CLASSES = 8
_SPACE, _SYMBOL, _CONTINUATION = 3, 5, 8
_CLASS = np.full(256, 6, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[list(SPACES)] = _SPACE
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[list(SYMBOLS)] = _SYMBOL
_CLASS[0xC0:], _CLASS[0x80:0xC0] = 7, _CONTINUATION

FEATURES = (
    "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, characters array<double>, words array<double>"
)
# Largest Jensen-Shannon distance (base 2, from 0 to 1) of ordinary text to its reference.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.45
# Fewest documents from which a language's usual text is learned.
MIN_DOCUMENTS = 20


def _repeated(words: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    found = windows(words, 3)
    order = np.sort(found)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    at = np.searchsorted(twice, found)
    inside = twice[np.minimum(at, len(twice) - 1)] == found
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(found)] |= inside
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _features(piece: pa.RecordBatch) -> pa.RecordBatch:
    texts = texts_as_bytes(piece.column("text"))
    words, at = word_hashes(texts)
    lowered, _ = word_hashes([t.lower() for t in texts])
    common, _ = word_hashes([w.encode() for w in COMMON_WORDS])
    common, place = np.unique(common, return_index=True)
    nearest = np.minimum(np.searchsorted(common, lowered), len(common) - 1)
    kind = np.where(common[nearest] == lowered, place[nearest], len(COMMON_WORDS))
    columns: list[list] = [[] for _ in range(7)]
    for text, start, end in zip(texts, at[:-1], at[1:]):
        n = int(end - start)
        classes = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=_CONTINUATION + 1)[:CHARACTER_CLASSES]
        shares = np.bincount(kind[start:end], minlength=len(COMMON_WORDS) + 1)
        row = (
            n, int(classes.sum() - classes[_SPACE]), int(classes[_SYMBOL]), _repeated_lines(text),
            _repeated(words[start:end]), (classes / max(1, classes.sum())).tolist(), (shares / max(1, n)).tolist(),
        )
        for column, value in zip(columns, row):
            column.append(value)
    counts = [pa.array(c, pa.int64()) for c in columns[:5]]
    shares = [pa.array(c, pa.list_(pa.float64())) for c in columns[5:]]
    names = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "words"]
    return pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("lang"), *counts, *shares], names)


def _references(passed: DataFrame, min_documents: int) -> DataFrame:
    """One row: the mean histograms of each language, as arrays `character_refs` and `word_refs`.

    Documents without a language give a reference only if no language has enough documents.
    """
    means = [
        F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(c)
        for c, n in (("characters", CHARACTER_CLASSES), ("words", len(COMMON_WORDS) + 1))
    ]
    by_language = passed.groupBy("lang").agg(F.count("*").alias("n"), *means).where(F.col("n") >= min_documents)
    named = lambda c: F.collect_list(F.when(F.col("lang").isNotNull(), F.col(c)))
    refs = lambda c: F.when(F.count("lang") > 0, named(c)).otherwise(F.collect_list(c))
    return by_language.agg(refs("characters").alias("character_refs"), refs("words").alias("word_refs"))


def _distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two histograms: the root of their divergence in bits."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(a, b, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_character_distance: float = MAX_CHARACTER_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Counts, distances and verdict for each row of `docs` (doc_id, text, lang).

    base_failed: fewer than `min_words` words, or more than `max_repeat_percent` of them in
    repeated three-word windows. kept: not base_failed, and both distances within limits.
    The nearest reference counts, whatever language the row names, so a missing or wrong
    `lang` rejects nothing. A language needs `min_documents` that are not base_failed to give a
    reference; without any reference the distances are null and reject nothing. Null and empty texts have no words and fail; repeated rows are
    each judged; an empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    features = materialize(map_pieces(texts, _features, FEATURES))
    nearest = lambda refs, own: F.array_min(F.transform(refs, lambda r: _distance(r, F.col(own))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # One row of a few hundred numbers for each language.
    judged = features.crossJoin(F.broadcast(_references(features.where(~failed), min_documents)))
    usual = (F.col("character_distance") <= max_character_distance) & (F.col("word_distance") <= max_word_distance)
    return (
        judged.withColumn("character_distance", nearest("character_refs", "characters"))
        .withColumn("word_distance", nearest("word_refs", "words"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(usual, F.lit(True)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "character_distance", "word_distance",
        )
    )
