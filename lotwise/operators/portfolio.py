"""What accounts hold: its worth month by month, and what planned sales of it would be taxed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise import HISTORY, STRATEGIES
from lotwise.functions import dimension, exact_sum
from lotwise.operators import matching, valuation
from lotwise.sources.config import fx_rates

AMOUNT2 = "decimal(38,2)"


def _month(ts: str) -> Column:
    """Months since year 0, so that consecutive months are consecutive numbers."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _each_month(changes: DataFrame, keys: list[str], last: int) -> DataFrame:
    """`changes` (one row per key and month with a change) carried on to every month up to `last`."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    until = F.coalesce(following - 1, F.lit(last))
    return changes.withColumn("until", until).withColumn("month", F.explode(F.sequence("month", "until"))).drop("until")


def portfolio_history(ledger: DataFrame, rates_table: DataFrame, last_year: int = 2025) -> DataFrame:
    """Each account's holdings at the end of every month from its first trade to the end of `last_year`.

    ledger: split-adjusted trades. `value` takes the price of the instrument's latest trade in any
    account at the rate of the month's year, short positions negative. `invested` is what all
    trades so far have cost, less what they brought, each at the rate of its own year. An
    instrument that needs a missing rate is left out of both and counted in `unvalued`.

    Trades are summed by history and month first. What is carried on to the months without trades
    are these sums, never trades.
    """
    last = last_year * 12 + 11
    rates = fx_rates(rates_table)
    trades = ledger.withColumns({"month": _month("ts"), "year": F.year("ts")}).where(F.col("month") <= last)
    paid = valuation.home_amount(F.col("quantity") * F.col("price"), F.col("rate"))
    sums = trades.join(dimension(rates), ["currency", "year"], "left").groupBy(*HISTORY, "month").agg(
        F.sum("quantity").alias("quantity"), F.sum(paid).alias("paid"), F.count_if(F.col("rate").isNull()).alias("missing")
    )
    so_far = Window.partitionBy(*HISTORY).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    positions = sums.select(*HISTORY, "month", *(F.sum(c).over(so_far).alias(c) for c in ("quantity", "paid", "missing")))

    latest = trades.groupBy("instrument_id", "month").agg(F.max_by(F.struct("price", "currency"), F.struct("ts", "row_id")).alias("latest"))
    market = _each_month(latest, ["instrument_id"], last).select("instrument_id", "month", "latest.*", F.floor(F.col("month") / 12).cast("int").alias("year"))
    market = market.join(dimension(rates), ["currency", "year"], "left").select("instrument_id", "month", F.col("price").alias("market_price"), "rate")

    rows = _each_month(positions, list(HISTORY), last).join(dimension(market), ["instrument_id", "month"])
    valued = (F.col("missing") == 0) & F.col("rate").isNotNull()
    worth = valuation.home_amount(F.col("quantity") * F.col("market_price"), F.col("rate"))
    total = lambda amount: F.coalesce(F.bround(F.sum(F.when(valued, amount)), 2), F.lit(0)).cast("decimal(30,2)")
    sums = rows.groupBy("account_id", "month").agg(
        total(worth).alias("value"), total(F.col("paid")).alias("invested"), F.count_if(~valued).alias("unvalued")
    )
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return sums.select(
        "account_id", F.last_day(first_day).alias("month"), F.col("value").cast(AMOUNT2).alias("value"), F.col("invested").cast(AMOUNT2).alias("invested"),
        (F.col("value") - F.col("invested")).cast(AMOUNT2).alias("gain"), "unvalued",
    )


def half_of_each(held: DataFrame) -> DataFrame:
    """A plan to sell half of every holding at its market price, rounded up to whole shares."""
    half = F.ceil(F.sum("remaining_quantity") / 2).cast("bigint").alias("quantity")
    return held.groupBy(*HISTORY).agg(half, F.first("market_price").alias("price"), F.first("market_currency").alias("currency"))


def preview_sales(held: DataFrame, planned: DataFrame, rates_table: DataFrame, tax_year: int) -> DataFrame:
    """The taxable profit of planned sales under each lot-matching strategy, the best one marked.

    held: lots of `valuation.held_at_market`. planned: at most one row per holding, with the
    `quantity` to sell at the end of `tax_year`, its `price` and `currency`. Shares beyond the holding
    don't count. Only the lots are replayed, not the trades before them. Fees are left out.
    """
    trade = {"fee": F.lit(0).cast("decimal(18,6)"), "split_ratio": F.lit(1).cast("decimal(38,18)")}
    lots = held.select(*HISTORY, "seq", "ts", F.col("remaining_quantity").alias("quantity"), "price", "currency", "multiplier")
    ends = lots.groupBy(*HISTORY).agg((F.max("seq") + 1).alias("seq"), F.first("multiplier").alias("multiplier"))
    sales = planned.join(ends, list(HISTORY)).select(
        *HISTORY, "seq", F.make_timestamp_ntz(F.lit(tax_year), *map(F.lit, (12, 31, 23, 59, 59))).alias("ts"),
        (-F.col("quantity")).alias("quantity"), "price", "currency", "multiplier",
    )
    trades = lots.unionByName(sales).withColumns({**trade, "fee_currency": F.col("currency")})
    replayed = matching.replay(matching.with_constant_strategy(trades, STRATEGIES[0]), average=False, compare_year=tax_year)
    valued = valuation.value_matches(replayed, rates_table).where("kind = 'match'")
    narrow = "decimal(30,10)"
    profit = F.when(F.col("exempt"), F.lit(0)).otherwise(F.col("income").cast(narrow) - F.col("cost").cast(narrow)).cast("decimal(38,10)")
    rows = valued.groupBy(*HISTORY, F.col("scenario").alias("strategy")).agg(
        F.sum("quantity").alias("quantity"), F.sum(F.when(F.col("exempt"), F.col("quantity")).otherwise(0)).alias("exempt_quantity"),
        F.bround(exact_sum(profit), 4).cast("decimal(38,4)").alias("profit"),
    )
    order = F.array_position(F.array(*map(F.lit, STRATEGIES)), F.col("strategy"))
    place = F.row_number().over(Window.partitionBy(*HISTORY).orderBy(F.col("profit").asc_nulls_last(), order))
    return rows.withColumn("best", (place == 1) & F.col("profit").isNotNull())
