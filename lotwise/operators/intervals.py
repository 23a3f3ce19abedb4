"""FIFO matching without a replay: the k-th share sold pairs with the k-th share bought.

Laid end to end in order of time, the bought shares of a history form one line and the sold ones
another. Each trade covers an interval of its line, and a match is where a buy's interval
overlaps a sale's. This holds for short sales too, as buys cover the oldest short first. Only a
sale at the very instant of a buy breaks the rule, as it can't use that buy as a lot.

The lines are cut where an interval starts. Each piece belongs to the last buy and the last sale
that started before it, which are running maxima. Sums and maxima run over parts of a bounded number of trades, and
then over the parts' totals, so one large history is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise import HISTORY
from lotwise.functions import dimension
from lotwise.session import materialize

# Trades of a history that one task numbers at a time.
PART_TRADES = 100_000


def _before(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """`rows` with `before`, the sum of `value` over the rows with a smaller seq and the same `keys`."""
    rows = rows.withColumn("part", F.floor(F.col("seq") / PART_TRADES))
    parts = rows.groupBy(*keys, "part").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*keys, "part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return rows.join(parts, [*keys, "part"]).withColumn("before", F.col("before") + F.col("earlier")).drop("part", "earlier")


def same_instant_histories(ledger: DataFrame) -> DataFrame:
    """Histories with a buy and a sale at the same instant."""
    sides = ledger.groupBy(*HISTORY, "ts").agg(F.max("quantity").alias("most"), F.min("quantity").alias("least"))
    return sides.filter((F.col("most") > 0) & (F.col("least") < 0)).select(*HISTORY).distinct()


def fifo_matches(ledger: DataFrame) -> DataFrame:
    """The FIFO matches of a split-adjusted ledger, in the columns of `matching.MATCH_COLUMNS`.

    For histories without a buy and a sale at the same instant (see `same_instant_histories`).
    """
    sale = F.col("quantity") < 0
    trades = ledger.filter(F.col("quantity") != 0).select(*HISTORY, "seq", sale.alias("sale"), F.abs("quantity").alias("shares"))
    placed = _before(trades, [*HISTORY, "sale"], F.col("shares"))
    trade = F.struct("seq", (F.col("before") + F.col("shares")).alias("end"))
    # Where an interval starts on either line. Starts of both lines may coincide.
    starts = materialize(placed.groupBy(*HISTORY, F.col("before").alias("at")).agg(
        F.max(F.when(~F.col("sale"), trade)).alias("buy"), F.max(F.when(F.col("sale"), trade)).alias("sold")
    ))
    # Parts of about equally many starts, cut at quantiles of their places.
    sizes = starts.groupBy(*HISTORY).agg(F.count("*").alias("n")).filter(F.col("n") > PART_TRADES)
    large = starts.join(dimension(materialize(sizes)), list(HISTORY), "left_semi")
    cuts = large.groupBy(*HISTORY).agg(F.percentile_approx("at", [i / 256 for i in range(1, 256)]).alias("cuts"))
    starts = starts.join(dimension(materialize(cuts)), list(HISTORY), "left")
    starts = starts.withColumn("part", F.size(F.filter(F.coalesce("cuts", F.array()), lambda c: c <= F.col("at")))).drop("cuts")

    parts = starts.groupBy(*HISTORY, "part").agg(F.max("buy").alias("buy"), F.max("sold").alias("sold"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*HISTORY).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *HISTORY, "part", F.max("buy").over(earlier).alias("buy_before"), F.max("sold").over(earlier).alias("sold_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
    )
    within = Window.partitionBy(*HISTORY, "part").orderBy("at")
    pieces = starts.select(
        *HISTORY, "part", "at", F.max("buy").over(within).alias("buy"), F.max("sold").over(within).alias("sold"),
        F.row_number().over(within).alias("nth"), F.col("sold").isNotNull().alias("opens"),
    ).join(parts, [*HISTORY, "part"])
    buy, sold = F.coalesce("buy", "buy_before"), F.coalesce("sold", "sold_before")
    pieces = pieces.select(
        *HISTORY, buy["seq"].alias("buy_seq"), sold["seq"].alias("sale_seq"), "opens", (F.col("n_before") + F.col("nth")).alias("nth"),
        (F.least(buy["end"], sold["end"]) - F.col("at")).alias("quantity"),
    )
    # A sale's pieces follow one another, so their numbers count its matches from where it opens.
    first = pieces.filter("opens").select(*HISTORY, "sale_seq", F.col("nth").alias("first"))
    matched = F.col("buy_seq").isNotNull() & F.col("sale_seq").isNotNull() & (F.col("quantity") > 0)
    return pieces.filter(matched).join(first, [*HISTORY, "sale_seq"]).select(
        *HISTORY, "sale_seq", (F.col("nth") - F.col("first") + 1).cast("int").alias("match_no"), "buy_seq", "quantity",
        (F.col("buy_seq") > F.col("sale_seq")).alias("is_short_cover"),
    )
