"""Mixing sources to target weights: fixed blocks of words, drawn by index.

The words of a source's documents are packed one after another into blocks of a fixed length.
Targets say how many words the mix takes from each source, which gives its number of slots.
Each slot draws an output shard at random, so the counts of the sources in a shard are
multinomial, given the totals that the targets fix. A slot's block comes from a pseudorandom
permutation of the source's block numbers, and slots are joined with the blocks by number.
Each pass over a permutation uses every block once, so no document is taken more often than
its source's target asks for. Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.running import running_total
from lotwise.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
BLOCK_WORDS = 512
# Slots that one row is unfolded into at a time, and slots of an output shard.
SLOTS_AT_ONCE = 1 << 15
SHARD_SLOTS = 1 << 12
ROWS_PER_PART = 50_000
# A prime above any number of blocks, so it has no common factor with one.
STRIDE = (1 << 31) - 1


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`sizes` (source, source_size) with `number` (from 0, by source, null last) and `target`.

    The mix has `share` times all words. Sources get theirs by weight, the weights repeating
    over the sources in order, but at most `most` times their own size; what exceeds that goes
    to the others by weight. So a target is the smaller of that cap and a common level times
    the weight. Capping the sources in order of cap per weight raises the level as long as it is
    right to cap them, which makes it the highest level that any such split gives.

    One row per source; these few rows are ordered in one task.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("number", F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("number", number).withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("level", (share * F.sum("source_size").over(everything) - capped) / rest)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return rows.select("source", "number", "source_size", target.alias("target"))


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """(number, block, round, words, shard) for each slot of the mix; `words` counts from the block's start."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    take = F.round("target").cast("bigint")
    rounds = F.floor(take / F.col("source_size"))
    rest = take - rounds * F.col("source_size")
    rows = sources.where("source_size > 0").select(
        "number", blocks.alias("blocks"), rounds.alias("rounds"), rest.alias("rest"),
        (rounds * blocks + F.ceil(rest / BLOCK_WORDS)).alias("slots"),
    )
    total = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("shards", F.ceil(F.sum("slots").over(total) / SHARD_SLOTS)).where("slots > 0")
    chunk = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_AT_ONCE))))
    first = F.col("chunk") * SLOTS_AT_ONCE
    last = F.least(first + SLOTS_AT_ONCE, F.col("slots")) - 1
    slot = chunk.repartition("number", "chunk").withColumn("slot", F.explode(F.sequence(first, last)))
    slot = slot.withColumn("round", F.floor(F.col("slot") / F.col("blocks"))).withColumn("place", F.pmod("slot", "blocks"))
    # The source's last block may be short. It keeps its place at the end of every round.
    full = F.col("blocks") - 1
    moved = F.pmod(F.col("place") * STRIDE + F.pmod(F.xxhash64(F.lit(seed), "number"), full), full)
    block = F.when(F.col("place") == full, full).otherwise(moved)
    words = F.when(F.col("round") < F.col("rounds"), F.lit(BLOCK_WORDS)).otherwise(
        F.least(F.lit(BLOCK_WORDS), F.col("rest") - F.col("place") * BLOCK_WORDS)
    )
    shard = F.pmod(F.xxhash64(F.lit(seed), "number", "slot"), "shards")
    return slot.select("number", block.alias("block"), "round", words.alias("words"), shard.alias("shard"))


def mix(rows: DataFrame, seed: int = 0, **targets) -> tuple[DataFrame, DataFrame]:
    """The mix of `rows` (key, source, size in words): its packed rows and its pieces.

    `key` is unique and not null. packed: `rows` with `number`, `source_size` and `target` of the source and
    `start`, the row's first word in the source. pieces: for each slot and row in its block
    (key, shard, round, first, last), the words taken of the row, `last` exclusive. `targets`
    are the options of `source_targets`.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = materialize(source_targets(totals.drop("rows"), **targets))
    parts = 16 + (rows.count() // ROWS_PER_PART)
    # A row per source.
    named = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    part = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(parts)).cast("int")
    packed = materialize(running_total(named, "number", part, ["key"], F.col("size"), "start"))

    end = F.col("start") + F.col("size")
    block = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    contents = packed.where("size > 0").select("number", "key", "start", end.alias("end"), F.explode(block).alias("block"))
    at = F.col("block") * BLOCK_WORDS
    pieces = _slots(sources, seed).join(contents, ["number", "block"]).select(
        "key", "shard", "round", F.greatest(F.lit(0), at - F.col("start")).alias("first"),
        (F.least("end", at + F.col("words")) - F.col("start")).alias("last"),
    )
    return packed, pieces.where("first < last")


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of `docs` (doc_id, text, source).

    Sizes are words. Null and empty texts have none, and nothing is taken of them. Documents
    without a source form one of their own, the last. Repeated rows are packed each. An empty
    table gives an empty result; other columns are ignored.
    """
    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size"))
    # Rows that agree in all three are numbered; which one gets which number changes nothing.
    copy = F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy("doc_id"))
    rows = materialize(sized.withColumn("key", F.struct("doc_id", "source", "size", copy.alias("copy"))))
    packed, pieces = mix(rows, **options)
    taken = pieces.groupBy("key").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return packed.join(taken, packed["key"].eqNullSafe(taken["key"]), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The texts of the mix of `docs` (doc_id, text, source, ...), with all columns of `docs`.

    A document gives a row for each round that takes words of it: its whole text, or the parts
    in the blocks that the round took. A document that the mix takes nothing of gives none.
    """
    copy = F.row_number().over(Window.partitionBy("_id", "_source", "_size").orderBy("_id"))
    keyed = docs.withColumns({"_id": F.col("doc_id").cast("bigint"), "_source": F.col("source").cast("string"), "_size": count_words(F.col("text"))})
    keyed = keyed.withColumn("_key", F.struct(F.col("_id").alias("doc_id"), F.col("_source").alias("source"), F.col("_size").alias("size"), copy.alias("copy")))
    rows = materialize(keyed.select(F.col("_key").alias("key"), F.col("_source").alias("source"), F.col("_size").alias("size")))
    _, pieces = mix(rows, **options)
    span = F.struct("first", "last")
    taken = pieces.groupBy(F.col("key").alias("_key"), "round").agg(
        F.sort_array(F.collect_list(span)).alias("_spans"), F.sum(F.col("last") - F.col("first")).alias("_taken")
    )
    words = F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), F.lit(0))
    part = F.transform("_spans", lambda s: F.array_join(F.slice(words, (s["first"] + 1).cast("int"), (s["last"] - s["first"]).cast("int")), ""))
    text = F.when(F.col("_taken") == F.col("_size"), F.col("text")).otherwise(F.array_join(part, ""))
    return keyed.join(taken, "_key").withColumn("text", text).select(*docs.columns)
