"""Sharding by balanced label propagation: linked documents share a shard, shard sizes stay even.

Link groups are laid end to end, larger ones first, and that line is cut into equal stretches:
each group starts in the shard of its stretch, and few have to move. In each round every link group proposes the shard that
most of its documents are in, among those with room for the whole group, and settles there as
far as the shard's quota admits it. Groups that weren't admitted propose again, until all are
settled. A last step evens the row counts out exactly with unlinked documents, as nothing is
cut by moving those. All of it works on narrow tables of ids, with aggregates and joins only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.running import running_total
from lotwise.session import materialize

# Into so many parts rows or groups of one kind are dealt by a hash, to be numbered.
PARTS = 16
ROWS_PER_PART = 50_000


def _dealt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(PARTS)).cast("int")


def _larger_first() -> Column:
    """Parts of groups (key, n) by size."""
    return PARTS * (64 - F.floor(F.log2("n"))).cast("int") + _dealt("key")


def _quota(shards: int, rows: int) -> Column:
    return F.lit(rows // shards) + (F.col("shard") < rows % shards).cast("int")


def _every(state: DataFrame, shards: int) -> DataFrame:
    return state.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))


def _shard_sized(links: DataFrame, most: int) -> DataFrame:
    """`links` (row, key, n) as (row, key), with keys of more than `most` rows split into keys of `most` and a rest."""
    large = running_total(links.where(F.col("n") > most), "key", _dealt("row"), ["row"], F.lit(1), "nth")
    split = large.select("row", F.xxhash64("key", F.floor(F.col("nth") / most)).alias("key"))
    return links.where(F.col("n") <= most).select("row", "key").unionByName(split)


def _line_up(links: DataFrame, shards: int) -> DataFrame:
    """(row, shard, settled): the rows of `links` in the shards where they start, none settled."""
    own = materialize(links.groupBy("row").agg(F.min("key").alias("key")))
    groups = own.groupBy("key").agg(F.count("*").alias("n")).withColumns({"all": F.lit(0), "order": -F.col("n")})
    lined = materialize(running_total(groups, "all", _larger_first(), ["order", "key"], F.col("n"), "at"))
    rows = lined.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    stretch = F.floor(F.col("at") * shards / F.lit(max(1, rows))).cast("int")
    return own.join(lined.select("key", stretch.alias("shard")), "key").select("row", "shard", F.lit(False).alias("settled"))


def _propagate(state: DataFrame, links: DataFrame, shards: int, rows: int) -> DataFrame:
    """One round over the linked rows: `state` (row, shard, settled) with more of them settled."""
    used = state.where("settled").groupBy("shard").agg(F.count("*").alias("used"))
    rooms = _every(state, shards).join(used, "shard", "left").select("shard", (_quota(shards, rows) - F.coalesce("used", F.lit(0))).alias("room"))
    rooms = rooms.where("room > 0")
    votes = links.join(state, "row").groupBy("key", "shard").agg(F.count("*").alias("n"), F.count_if(~F.col("settled")).alias("open"))
    # At most a row for each shard.
    votes = votes.join(F.broadcast(rooms), "shard", "left").groupBy("key").agg(
        F.sum("open").alias("size"), F.collect_list(F.struct("n", (-F.col("shard")).alias("s"), "room")).alias("votes")
    ).where("size > 0")
    groups = votes.crossJoin(F.broadcast(rooms.agg(F.sort_array(F.collect_list(F.struct("shard", "room"))).alias("rooms"))))
    fits = lambda x: x["room"] >= F.col("size")
    any_of = lambda found: F.get(found, F.pmod(F.xxhash64("key"), F.nullif(F.size(found), F.lit(0))).cast("int"))["shard"]
    wish = F.coalesce(-F.array_max(F.filter("votes", fits))["s"], any_of(F.filter("rooms", fits)), any_of(F.col("rooms")))
    groups = groups.select("key", "size", wish.alias("wish"))
    # A row with several keys goes with its largest group.
    asking = links.join(state.where("not settled").select("row"), "row").join(groups, "key").groupBy("row").agg(F.max(F.struct("size", "key", "wish")).alias("top"))
    asking = materialize(asking.select("row", "top.key", "top.wish"))

    # Larger groups come first, as smaller ones find room more easily.
    units = asking.groupBy("key", "wish").agg(F.count("*").alias("n"), (-F.count("*")).alias("order"))
    queue = running_total(units, "wish", _larger_first(), ["order", "key"], F.col("n"), "at")
    # A group is cut only where it is the first to ask and no shard has room for all of it.
    taken = F.when(F.col("at") + F.col("n") <= F.col("room"), F.col("n")).when(F.col("at") == 0, F.col("room"))
    admitted = queue.join(F.broadcast(rooms.withColumnRenamed("shard", "wish")), "wish").select("key", "n", taken.alias("taken")).where("taken > 0")
    moving = asking.join(admitted, "key")
    cut = running_total(moving.where("taken < n"), "key", _dealt("row"), ["row"], F.lit(1), "nth").where("nth < taken")
    moving = moving.where("taken = n").select("row", "wish").unionByName(cut.select("row", "wish"))
    return state.join(moving, "row", "left").select(
        "row", F.coalesce("wish", "shard").alias("shard"), (F.col("settled") | F.col("wish").isNotNull()).alias("settled")
    )


def _even_out(state: DataFrame, linked: DataFrame, shards: int, rows: int) -> DataFrame:
    """(row, shard, slot) with row counts at most one apart and slots without gaps."""
    parts = max(16, rows // (shards * ROWS_PER_PART))
    keyed = state.join(linked, "row", "left")
    part = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(parts))).otherwise(parts + F.pmod(F.xxhash64("row"), F.lit(parts)))
    placed = running_total(keyed, "shard", part.cast("int"), ["key", "row"], F.lit(1), "slot")
    sizes = _every(state, shards).join(state.groupBy("shard").agg(F.count("*").alias("n")), "shard", "left").select(
        "shard", F.coalesce("n", F.lit(0)).alias("n"), _quota(shards, rows).alias("quota")
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(F.greatest(c, F.lit(0))).over(before), F.lit(0))
    # One row for each shard: how many surplus rows and free slots the shards before it have.
    sizes = sizes.withColumn("surplus", earlier(F.col("n") - F.col("quota"))).withColumn("free", earlier(F.col("quota") - F.col("n")))
    slots = sizes.where("n < quota").agg(F.collect_list(F.struct("free", "shard", "n", "quota")).alias("slots"))
    placed = placed.join(F.broadcast(sizes.select("shard", "quota", "surplus")), "shard").crossJoin(F.broadcast(slots))
    extra = F.col("surplus") + F.col("slot") - F.col("quota")
    to = F.get(F.filter("slots", lambda s: (s["free"] <= extra) & (extra < s["free"] + s["quota"] - s["n"])), F.lit(0))
    stays = F.col("slot") < F.col("quota")
    return placed.select(
        "row", F.when(stays, F.col("shard")).otherwise(to["shard"]).cast("int").alias("shard"),
        F.when(stays, F.col("slot")).otherwise(to["n"] + extra - to["free"]).cast("bigint").alias("slot"),
    )


def assign_shards(rows: DataFrame, links: DataFrame, shards: int = 40) -> DataFrame:
    """(row, shard, slot) for each row of `rows` (row), which `links` (row, key) ties into groups.

    `row` is unique and not null. Rows with a common key are linked; a row may have several
    keys or none, and links without a key are ignored. Shards count from 0, their row counts
    are at most one apart, and slots count from 0 in each. A group is cut only if it is larger
    than a shard or no shard has room for all of it. An empty table gives an empty result.
    """
    links = links.where("key is not null").select("row", "key").distinct()
    shared = links.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    first = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    n = rows.count()
    links = materialize(_shard_sized(links.join(shared, "key"), max(1, n // shards)))
    state = materialize(_line_up(links, shards))
    while state.where("not settled").take(1):
        state = materialize(_propagate(state, links, shards, n))
    settled = state.select("row", F.col("shard").alias("own"))
    placed = materialize(rows.select("row", first).join(settled, "row", "left").select("row", F.coalesce("own", "shard").alias("shard")))
    return _even_out(placed, links.groupBy("row").agg(F.min("key").alias("key")), shards, n)


def measured(docs: DataFrame) -> DataFrame:
    """A written narrow table of `docs`: row number, doc_id, size, checksum and link key of the text.

    The size is the text's UTF-8 bytes plus 16 for its record; null has no bytes and no key.
    """
    text = F.coalesce("text", F.lit(""))
    return materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text", F.octet_length("text")).alias("hash"), F.col("text").isNotNull().alias("linked"),
    ).withColumn("key", F.when(F.col("linked"), F.col("hash"))).drop("hash", "linked"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Each row of `docs` (doc_id, text) with its shard and slot; equal texts are linked.

    Returns (doc_id, size, text_crc32, shard, slot). Repeated rows are placed each; null
    texts count as empty and are linked with nothing. Other columns are ignored.
    """
    rows = measured(docs)
    placed = assign_shards(rows.select("row"), rows.select("row", "key"), shards)
    return rows.join(placed, "row").select("doc_id", "size", "text_crc32", "shard", "slot")


def sharded_corpus(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The columns doc_id, text, lang and source of `docs` with each row's shard and slot."""
    own = docs.select("doc_id", "text", "lang", "source", F.monotonically_increasing_id().alias("row"))
    rows = materialize(own.withColumn("key", F.xxhash64("text", F.octet_length("text"))))
    links = rows.where("text is not null").select("row", "key")
    return rows.drop("key").join(assign_shards(rows.select("row"), links, shards), "row").drop("row")
