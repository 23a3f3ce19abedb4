"""Dividends that statements report, typed row by row and totalled by instrument and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import csv_fields, dimension, parse_decimal
from lotwise.functions.columns import parse_date
from lotwise.issues import issue_rows
from lotwise.sources.config import fx_rates

HEADER, DATA = "Dividends,Header,", "Dividends,Data,"
# Lines of a file that one task looks through for headers at a time.
PART_LINES = 100_000
_SYMBOL = r"(?s)^(.*?)(?:\(| Cash Dividend|\z)"


def _with_header(lines: DataFrame) -> DataFrame:
    """Dividend data lines, split into fields, with the last dividend header before them in their file."""
    rows = lines.filter(F.col("line").startswith(HEADER) | F.col("line").startswith(DATA)).select(
        "line_id", "account_id", "file_id", "line_no", F.col("line").startswith(HEADER).alias("names"), csv_fields(F.col("line")).alias("fields"),
        F.floor(F.col("line_no") / PART_LINES).alias("part"),
    )
    header = F.when(F.col("names"), F.transform("fields", lambda f: F.trim(f)))
    parts = rows.groupBy("file_id", "part").agg(F.max_by(header, F.when(F.col("names"), F.col("line_no"))).alias("last"))
    earlier = Window.partitionBy("file_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_id", "part", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    within = F.last(header, ignorenulls=True).over(Window.partitionBy("file_id", "part").orderBy("line_no"))
    bound = rows.withColumn("own", within).join(parts, ["file_id", "part"])
    return bound.filter(~F.col("names")).withColumn("header", F.coalesce("own", "before"))


def dividend_rows(lines: DataFrame) -> DataFrame:
    """Every dividend data line of the statements: symbol, date, currency, amount and whether all of them are `readable`."""
    rows = _with_header(lines).withColumn("fits", F.coalesce(F.size("header") == F.size("fields"), F.lit(False)))
    at = lambda name: F.when(F.col("fits") & F.array_contains("header", name), F.get("fields", (F.array_position("header", name) - 1).cast("int")))
    typed = rows.select(
        "line_id", "account_id", at("Currency").alias("currency"), parse_date(at("Date")).alias("date"),
        F.regexp_replace(F.regexp_extract(at("Description"), _SYMBOL, 1), r"^\s+|\s+$", "").alias("symbol"),
        parse_decimal(at("Amount"), thousands=True).alias("amount"),
    )
    filled = F.col("date").isNotNull() & F.col("amount").isNotNull() & (F.col("symbol") != "") & (F.trim("currency") != "")
    return typed.withColumn("readable", F.coalesce(filled, F.lit(False)))


def dividend_issues(rows: DataFrame) -> DataFrame:
    """Dividend lines left out of the totals; the statements' own total lines are among them."""
    return issue_rows(rows.filter(~F.col("readable")), "ibkr", "line_id", "bad_dividend", "warning", "account_id", "symbol")


def dividend_income(rows: DataFrame, rates_table: DataFrame) -> DataFrame:
    """Dividends per account, symbol, year and currency, also in the home currency at the year's rate.

    Repeated lines and negative corrections count. Without a rate there is no home amount.
    """
    total = F.sum("amount").cast("decimal(38,6)").alias("amount")
    sums = rows.filter("readable").groupBy("account_id", "symbol", F.year("date").alias("tax_year"), "currency").agg(total)
    rates = dimension(fx_rates(rates_table).withColumnRenamed("year", "tax_year"))
    home = F.bround(F.col("amount").cast("decimal(24,6)") * F.col("rate"), 4).cast("decimal(38,4)")
    return sums.join(rates, ["currency", "tax_year"], "left").select(
        "account_id", "symbol", "tax_year", "currency", "amount", home.alias("amount_home")
    )
