"""Valuation of matches in the home currency and the per-sale gains.

Rates are a small dimension joined by (currency, year) with a size-checked broadcast, so
valuation is a map-side step on the replay output. Sums never skip a missing rate: a
null amount makes the whole sum null and flags the sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise import HISTORY
from lotwise.functions import dimension, exact_sum, whole_days
from lotwise.issues import issue_rows
from lotwise.sources.config import fx_rates

HOLDING_DAYS = 1095
MONEY = "decimal(38,10)"


def _rate(df: DataFrame, rates: DataFrame, currency: str, ts: str, name: str) -> DataFrame:
    """`df` with `name`, the rate of its `currency` column in the year of its `ts` column.

    `rates` is joined as it is (not re-projected), so the several lookups of one query
    share one broadcast of the rate table.
    """
    r = rates.alias(name)
    cond = (df[currency] == F.col(f"{name}.currency")) & (F.year(df[ts]) == F.col(f"{name}.year"))
    return df.join(r, cond, "left").select(df["*"], F.col(f"{name}.rate").alias(name))


def home_amount(units: Column, rate: Column) -> Column:
    """Amount times rate, exact: units narrowed to decimal(24,6) before the multiplication."""
    return (units.cast("decimal(24,6)") * rate).cast(MONEY)


def _average_cost(quantity: Column, bep: Column, rate: Column) -> Column:
    """Quantity times average price times rate, exact and rounded once; null when out of range.

    No decimal holds the whole product, so the price's whole part and its fraction are
    multiplied apart. The whole part gives 4 places at most, which the rounding leaves alone.
    """
    factor = (quantity.cast("decimal(14,0)") * rate).try_cast("decimal(18,4)")
    whole = F.when(bep < 0, -F.floor(-bep)).otherwise(F.floor(bep)).try_cast("decimal(19,0)")
    fraction = (bep % F.lit(1).cast("decimal(1,0)")).cast("decimal(18,18)")
    parts = [(factor * part).try_cast("decimal(37,10)") for part in (whole, fraction)]
    return F.try_add(*parts).try_cast(MONEY)


def fx_convert_issues(ledger: DataFrame, rates_table: DataFrame, source: str, ref: str) -> DataFrame:
    """An error for each ledger row without a rate for its price or fee, with the currency and year."""
    rows = _with_rates(ledger, rates_table)
    named = F.coalesce(F.when(F.col("price_rate").isNull(), F.col("currency")), F.when(F.col("fee_rate").isNull(), F.col("fee_currency")))
    missing = rows.withColumns({"missing_currency": named, "missing_year": F.year("ts")}).where(F.col("missing_currency").isNotNull())
    detail = F.concat_ws(" ", "missing_currency", "missing_year")
    return issue_rows(missing, source, ref, "no_rate", "error", "account_id", "instrument_id", detail)


def _with_rates(ledger: DataFrame, rates_table: DataFrame) -> DataFrame:
    """The ledger with `price_rate` and `fee_rate`, null where there is none."""
    rates = dimension(fx_rates(rates_table))
    return _rate(_rate(ledger, rates, "currency", "ts", "price_rate"), rates, "fee_currency", "ts", "fee_rate")


def fx_convert(ledger: DataFrame, rates_table: DataFrame) -> DataFrame:
    """Each ledger row's price and fee in the home currency at its own year's rate."""
    return _with_rates(ledger, rates_table).select(
        *HISTORY,
        "seq",
        "price_rate",
        "fee_rate",
        home_amount(F.col("price") * F.col("multiplier"), F.col("price_rate")).alias("price_home"),
        home_amount(F.col("fee"), F.col("fee_rate")).alias("fee_home"),
        "currency",
        "fee_currency",
        "ts",
    )


def value_matches(
    replayed: DataFrame,
    rates_table: DataFrame,
    holding_test: bool = True,
    break_even: bool = False,
    holding_days: int = HOLDING_DAYS,
) -> DataFrame:
    """Match and unmatched-sale rows of a replay with their home-currency amounts and tax flags.

    Adds income, cost, buy_fee_home, sale_fee_home, held_days, exempt, taxable, tax_year,
    close_ts and rate-missing flags. With `break_even`, cost uses the sale's moving
    average cost at the matched buy's rate. Matches held more than `holding_days` are exempt.
    """
    rates = dimension(fx_rates(rates_table))
    rows = replayed.filter(F.col("kind").isin("match", "unmatched"))
    rows = _rate(rows, rates, "sale_currency", "sale_ts", "sale_rate")
    rows = _rate(rows, rates, "sale_fee_currency", "sale_ts", "sale_fee_rate")
    rows = _rate(rows, rates, "buy_currency", "buy_ts", "buy_rate")
    rows = _rate(rows, rates, "buy_fee_currency", "buy_ts", "buy_fee_rate")
    is_match = F.col("kind") == "match"
    qty_units = F.col("quantity") * F.col("multiplier")
    income = home_amount(qty_units * F.col("sale_price"), F.col("sale_rate"))
    if break_even:
        cost = _average_cost(qty_units, F.col("sale_bep"), F.col("buy_rate"))
    else:
        cost = home_amount(qty_units * F.col("buy_price"), F.col("buy_rate"))
    held = whole_days(F.col("buy_ts"), F.col("sale_ts"))
    exempt = is_match & ~F.col("is_short_cover") & (held > holding_days)
    closes = F.greatest("sale_ts", "buy_ts")
    keys = ["scenario", *HISTORY, "sale_seq"]
    valued = rows.select(
        *[c for c in replayed.columns if c not in ("kind",)],
        "kind",
        F.when(is_match, income).otherwise(F.lit(0).cast(MONEY)).alias("income"),
        F.when(is_match, cost).otherwise(F.lit(0).cast(MONEY)).alias("cost"),
        F.when(is_match & F.col("carries_buy_fee"), home_amount(F.col("buy_fee"), F.col("buy_fee_rate")))
        .otherwise(F.lit(0).cast(MONEY))
        .alias("buy_fee_home"),
        home_amount(F.col("sale_fee"), F.col("sale_fee_rate")).alias("sale_fee_home"),
        F.when(is_match, held).alias("held_days"),
        F.coalesce(exempt, F.lit(False)).alias("exempt"),
        F.when(is_match, F.year(closes)).otherwise(F.year("sale_ts")).alias("tax_year"),
        F.coalesce(closes, F.col("sale_ts")).alias("_closes"),
        (
            F.col("sale_rate").isNull()
            | (is_match & F.col("buy_rate").isNull())
            | (is_match & F.col("carries_buy_fee") & F.col("buy_fee_rate").isNull())
            | (is_match & break_even & cost.isNull())
        ).alias("rate_missing"),
        F.col("sale_rate").isNull().alias("sale_rate_missing"),
    )
    taxable = ~(F.col("exempt") & F.lit(holding_test))
    w = Window.partitionBy(*keys)
    return valued.withColumn("taxable", F.when(is_match, taxable).otherwise(F.lit(False))).withColumn(
        "close_ts", F.max("_closes").over(w)
    ).drop("_closes")


def sale_gains(valued: DataFrame, holding_test: bool = True) -> DataFrame:
    """Income, cost, profit and fees per (history, sale, tax year), exact and unrounded.

    Only taxable matches count. The sale's own fee is added to a group with a taxable
    match, so a short covered over two years deducts it in both. An unmatched sale gives
    one zero row in its own year. `rate_missing` marks groups that needed a missing rate.
    """
    keys = ["scenario", *HISTORY, "sale_seq", "tax_year"]
    tax = F.col("taxable")
    grouped = valued.groupBy(*keys).agg(
        F.max("close_ts").alias("close_ts"),
        exact_sum(F.when(tax, F.col("income")).otherwise(F.lit(0).cast(MONEY))).alias("income"),
        exact_sum(F.when(tax, F.col("cost")).otherwise(F.lit(0).cast(MONEY))).alias("cost"),
        exact_sum(F.when(tax, F.col("buy_fee_home")).otherwise(F.lit(0).cast(MONEY))).alias("match_fees"),
        F.bool_or(tax).alias("any_taxable"),
        F.first("sale_fee_home").alias("sale_fee_home"),
        F.sum(F.when(F.col("exempt") & F.lit(holding_test), F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias("exempt_quantity"),
        F.bool_or("rate_missing").alias("rate_missing"),
    )
    narrow = "decimal(30,10)"
    fees = F.col("match_fees").cast(narrow) + F.when(F.col("any_taxable"), F.col("sale_fee_home")).otherwise(F.lit(0)).cast(narrow)
    missing = F.col("rate_missing") | (F.col("any_taxable") & F.col("sale_fee_home").isNull())
    return grouped.select(
        *keys,
        "close_ts",
        F.col("income").cast(MONEY).alias("income"),
        F.col("cost").cast(MONEY).alias("cost"),
        (F.col("income").cast(narrow) - F.col("cost").cast(narrow)).cast(MONEY).alias("profit"),
        fees.cast(MONEY).alias("fees"),
        "exempt_quantity",
        missing.alias("rate_missing"),
    )


def match_valuation(valued: DataFrame) -> DataFrame:
    return valued.filter(F.col("kind") == "match").select(
        *HISTORY, "sale_seq", "match_no",
        "income",
        "cost",
        "buy_fee_home",
    )


def holding_period(valued: DataFrame) -> DataFrame:
    return valued.filter(F.col("kind") == "match").select(
        *HISTORY, "sale_seq", "match_no", F.col("held_days").cast("bigint").alias("held_days"), "exempt", "taxable"
    )


def tax_year_attribution(valued: DataFrame) -> DataFrame:
    return valued.filter(F.col("kind") == "match").select(
        *HISTORY, "sale_seq", "match_no", F.col("tax_year").cast("int").alias("tax_year"), "close_ts"
    )


def held_at_market(lots: DataFrame, ledger: DataFrame) -> DataFrame:
    """The long `lots` with their currency and multiplier and the price of the instrument's latest trade in any account.

    lots: rows of `matching.open_lots`. ledger: the split-adjusted trades behind them.
    """
    latest = F.max_by(F.struct("price", "currency"), F.struct("ts", "row_id")).alias("latest")
    market = ledger.groupBy("instrument_id").agg(latest).select(
        "instrument_id", F.col("latest.price").alias("market_price"), F.col("latest.currency").alias("market_currency")
    )
    held = lots.filter(F.col("side") == "long").join(ledger.select(*HISTORY, "seq", "currency", "multiplier"), [*HISTORY, "seq"])
    return held.join(market, "instrument_id")


def holdings_outlook(held: DataFrame, rates_table: DataFrame, tax_year: int) -> DataFrame:
    """Each lot of `held_at_market` with the time from which its sale is exempt, and what a sale would gain now.

    Lots are valued at the rate of the year they were bought in, the market price at that of
    `tax_year`; without one of them there is no gain. Fees are left out.
    """
    rates = dimension(fx_rates(rates_table))
    held = held.withColumn("market_ts", F.make_timestamp_ntz(F.lit(tax_year), *map(F.lit, (12, 31, 0, 0, 0))))
    rows = _rate(_rate(held, rates, "market_currency", "market_ts", "market_rate"), rates, "currency", "ts", "lot_rate")
    units = F.col("remaining_quantity") * F.col("multiplier")
    narrow = "decimal(30,10)"
    gain = home_amount(units * F.col("market_price"), F.col("market_rate")).cast(narrow) - home_amount(units * F.col("price"), F.col("lot_rate")).cast(narrow)
    return rows.select(
        *HISTORY, "seq", "ts", "remaining_quantity", "price",
        (F.col("ts") + F.make_dt_interval(F.lit(HOLDING_DAYS + 1))).alias("exempt_from"),
        "market_price", "market_currency", F.bround(gain, 4).cast("decimal(38,4)").alias("unrealised_profit"),
    )
