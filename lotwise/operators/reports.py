"""Totals and reports: per instrument and year, per account and year, and the audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise import HISTORY

AMOUNT4 = "decimal(38,4)"
AMOUNT2 = "decimal(38,2)"
RESULT_COLUMNS = (
    "account_id", "instrument_id", "tax_year", "instrument_name", "status", "income", "cost", "profit", "fees",
)


def instrument_totals(sales: DataFrame, errors: DataFrame | None = None) -> DataFrame:
    """Income, cost and fees per (scenario, history, tax year), each sum rounded half-even
    to 4 places; profit is rounded income minus rounded cost.

    `errors` holds (scenario, history, tax_year) rows whose status is ERROR; they give no row.
    """
    keys = ["scenario", *HISTORY, "tax_year"]
    sums = sales.groupBy(*keys).agg(
        F.bround(F.sum("income"), 4).cast(AMOUNT4).alias("income"),
        F.bround(F.sum("cost"), 4).cast(AMOUNT4).alias("cost"),
        F.bround(F.sum("fees"), 4).cast(AMOUNT4).alias("fees"),
        F.sum("exempt_quantity").cast("bigint").alias("exempt_quantity"),
    )
    if errors is not None:
        sums = sums.join(errors.select(*keys), keys, "left_anti")
    narrow = "decimal(30,4)"
    return sums.select(
        *keys,
        "income",
        "cost",
        (F.col("income").cast(narrow) - F.col("cost").cast(narrow)).cast(AMOUNT4).alias("profit"),
        "fees",
        "exempt_quantity",
    )


def exempt_quantity(sales: DataFrame) -> DataFrame:
    """Shares per history and tax year left untaxed by the holding-period exemption."""
    return sales.groupBy("scenario", *HISTORY, "tax_year").agg(
        F.coalesce(F.sum("exempt_quantity"), F.lit(0)).cast("bigint").alias("exempt_quantity")
    )


def instrument_results(
    ledger: DataFrame,
    totals: DataFrame,
    history_errors: DataFrame,
    year_errors: DataFrame,
    years: list[int],
    scenarios: list[str] | None = None,
) -> DataFrame:
    """One row per (scenario, history, tax year in `years`) with a trade in that year.

    status is 'ERROR' when the history failed a check (`history_errors`: scenario, history
    and the first year that it counts for) or the year needs a missing rate (`year_errors`: scenario, history, year);
    else 'OK' when the history has a sale in any year up to the tax year; else 'No sales'.
    Amounts come from `totals` and are 0 when absent or on ERROR.
    """
    order = F.struct("file_id", "line_no") if "file_id" in ledger.columns else F.col("seq")
    year = F.year("ts")
    per_year = ledger.groupBy(*HISTORY, year.alias("tax_year")).agg(F.count(F.lit(1)).alias("trades"))
    per_year = per_year.filter(F.col("tax_year").isin(list(years)))
    stats = ledger.groupBy(*HISTORY).agg(
        F.min_by("instrument_name", order).alias("instrument_name"),
        F.min(F.when(F.col("quantity") < 0, year)).alias("first_sale_year"),
    )
    rows = per_year.join(stats, list(HISTORY))
    rows = rows.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in (scenarios or [""])])))
    he = history_errors.groupBy("scenario", *HISTORY).agg(F.min("since").alias("_since"))
    ye = year_errors.select("scenario", *HISTORY, "tax_year").distinct().withColumn("_year_error", F.lit(True))
    keys = ["scenario", *HISTORY, "tax_year"]
    joined = (
        rows.join(he, ["scenario", *HISTORY], "left")
        .join(ye, keys, "left")
        .join(totals.select(*keys, "income", "cost", "profit", "fees"), keys, "left")
    )
    error = F.coalesce(F.col("_since") <= F.col("tax_year"), F.lit(False)) | F.coalesce("_year_error", F.lit(False))
    status = (
        F.when(error, F.lit("ERROR"))
        .when(F.col("first_sale_year") <= F.col("tax_year"), F.lit("OK"))
        .otherwise(F.lit("No sales"))
    )
    zero = F.lit(0).cast(AMOUNT4)

    def amount(c):
        return F.when(error, zero).otherwise(F.coalesce(F.col(c), zero)).cast(AMOUNT4).alias(c)

    return joined.select(
        "scenario",
        *HISTORY,
        F.col("tax_year").cast("int").alias("tax_year"),
        "instrument_name",
        status.alias("status"),
        amount("income"),
        amount("cost"),
        amount("profit"),
        amount("fees"),
    )


def tax_summary(results: DataFrame, tax_rate: str = "0.15") -> DataFrame:
    """Account totals per tax year to 2 places, profit before and after fees, error count and
    the tax estimate (not floored at zero)."""
    keys = [c for c in ("scenario",) if c in results.columns] + ["account_id", "tax_year"]
    sums = results.groupBy(*keys).agg(
        F.bround(F.sum("income"), 2).cast(AMOUNT2).alias("income"),
        F.bround(F.sum("cost"), 2).cast(AMOUNT2).alias("cost"),
        F.bround(F.sum("fees"), 2).cast(AMOUNT2).alias("fees"),
        F.count_if(F.col("status") == "ERROR").cast("bigint").alias("errors"),
    )
    narrow = "decimal(30,2)"
    profit = F.col("income").cast(narrow) - F.col("cost").cast(narrow)
    after = (profit - F.col("fees").cast(narrow)).cast(narrow)
    return sums.select(
        *keys,
        "income",
        "cost",
        "fees",
        profit.cast(AMOUNT2).alias("profit"),
        after.cast(AMOUNT2).alias("profit_after_fees"),
        "errors",
        F.bround(after * F.lit(tax_rate).cast("decimal(6,4)"), 2).cast(AMOUNT2).alias("tax"),
    )


def pairing_audit(adjusted: DataFrame, valued: DataFrame) -> DataFrame:
    """Audit trail: one 'close' row per sale and one 'open' row per match.

    Sales of all years are numbered from 0 by seq within their history; the pair id is the
    sale time as 'yyyy-MM-ddTHH:mm:ss', '_' and that number. The sale is the close side
    even for shorts. Open rows show the real (split-adjusted) buy price and the exemption
    flag of every year.
    """
    w = Window.partitionBy(*HISTORY).orderBy("seq")
    sales = adjusted.filter(F.col("quantity") < 0).select(
        *HISTORY,
        F.col("seq").alias("sale_seq"),
        "ts",
        "quantity",
        "split_ratio",
        "price",
        "currency",
        (F.row_number().over(w) - 1).alias("idx"),
    )
    sales = sales.withColumn(
        "pair_id", F.concat(F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("_"), F.col("idx").cast("string"))
    )
    closes = valued.groupBy(*HISTORY, "sale_seq").agg(F.max("close_ts").alias("close_ts"))
    close_rows = sales.join(closes, [*HISTORY, "sale_seq"], "left").select(
        "pair_id",
        F.lit("close").alias("side"),
        *HISTORY,
        F.lit(0).alias("match_no"),
        "ts",
        F.when(F.col("close_ts") != F.col("ts"), F.col("close_ts")).alias("close_ts"),
        "quantity",
        "split_ratio",
        "price",
        "currency",
        F.lit(None).cast("boolean").alias("exempt"),
    )
    m = valued.filter(F.col("kind") == "match")
    open_rows = m.join(sales.select(*HISTORY, "sale_seq", "pair_id"), [*HISTORY, "sale_seq"]).select(
        "pair_id",
        F.lit("open").alias("side"),
        *HISTORY,
        "match_no",
        F.col("buy_ts").alias("ts"),
        F.lit(None).cast("timestamp_ntz").alias("close_ts"),
        "quantity",
        F.col("buy_split_ratio").alias("split_ratio"),
        F.col("buy_price").alias("price"),
        F.col("buy_currency").alias("currency"),
        "exempt",
    )
    return close_rows.unionByName(open_rows)
