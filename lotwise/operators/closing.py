"""Closed years: the lots and shorts that each history carries over, and replays that go on from them.

Matches never change once later trades come in, so what is open at the end of a year follows from
the matches up to it. A history can then be replayed from any year on with the closing before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import HISTORY
from lotwise.functions import dimension

CLOSING_COLUMNS = (
    "account_id", "instrument_id", "year", "seq", "side", "ts", "remaining_quantity", "price", "currency", "open_fee", "fee_currency",
)


def year_end_lots(prepared: DataFrame, replayed: DataFrame, years: list[int]) -> DataFrame:
    """One row per year of `years` and lot or short that is open at its end.

    prepared: what `replayed` was made from; held histories give no rows. Besides CLOSING_COLUMNS
    a row has what a later replay needs: `fee_used`, `multiplier` and `split_ratio`. `open_fee` is
    what later matches can deduct: a buy's fee until a match has used it, a short's fee always.
    """
    matches = replayed.filter(F.col("kind") == "match").select(
        *HISTORY, F.explode(F.array("sale_seq", "buy_seq")).alias("seq"), F.year(F.greatest("sale_ts", "buy_ts")).alias("in"), "quantity"
    )
    used = matches.groupBy(*HISTORY, "seq", "in").agg(F.sum("quantity").alias("n"))
    used = used.groupBy(*HISTORY, "seq").agg(F.collect_list(F.struct("in", "n")).alias("used"))
    first = F.year("ts")
    if "from_year" in prepared.columns:
        first = F.when(F.col("opening"), F.col("from_year")).otherwise(first)
    trades = prepared.filter(~F.col("hold")).withColumn("first", F.greatest(first, F.lit(min(years)))).filter(F.col("first") <= max(years))
    rows = trades.join(used, [*HISTORY, "seq"], "left").withColumn("year", F.explode(F.sequence("first", F.lit(max(years)))))
    rows = rows.withColumn("used", F.filter(F.coalesce("used", F.array()), lambda u: u["in"] <= F.col("year")))
    left = F.abs("quantity") - F.aggregate("used", F.lit(0).cast("bigint"), lambda total, u: total + u["n"])
    long = F.col("quantity") >= 0
    fee_used = long & (F.col("fee").isNull() | (F.size("used") > 0))
    return rows.withColumn("left", left).filter(F.col("left") > 0).select(
        *HISTORY, "year", "seq", F.when(long, F.lit("long")).otherwise(F.lit("short")).alias("side"), "ts",
        F.when(long, F.col("left")).otherwise(-F.col("left")).cast("bigint").alias("remaining_quantity"), "price", "currency",
        F.when(fee_used, F.lit(0)).otherwise(F.col("fee")).cast("decimal(18,6)").alias("open_fee"), "fee_currency",
        fee_used.alias("fee_used"), "multiplier", "split_ratio",
    )


def carried_lots(closings: DataFrame, resumed: DataFrame) -> DataFrame:
    """What the histories of `resumed` (history, from_year) start from: their rows of the closing before that year."""
    rows = closings.join(dimension(resumed), list(HISTORY)).filter(F.col("year") == F.col("from_year") - 1)
    return rows.select(
        *HISTORY, "from_year", "seq", "ts", F.col("remaining_quantity").alias("quantity"), "price", "currency",
        F.when(~F.col("fee_used"), F.col("open_fee")).alias("fee"), "fee_currency", "multiplier", "split_ratio",
    )
