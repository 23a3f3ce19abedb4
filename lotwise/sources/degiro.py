"""Flat trade exports: one row per exported CSV line, every value still text.

The jobs here type the rows, tell trades from bookkeeping rows, drop transfer rows and
project what is left to the trade ledger keyed by (account_id, instrument_id, seq).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import dimension, parse_decimal, parse_timestamp
from lotwise.issues import issue_rows

LEDGER_ORDER = ("ts", "file_id", "line_no")
LEDGER_COLUMNS = (
    "account_id", "instrument_id", "seq", "row_id", "instrument_name", "ts", "quantity",
    "price", "currency", "fee", "fee_currency", "multiplier",
)


def _reason() -> F.Column:
    """Why a row is no trade: 'no_date', 'split_bookkeeping' or null."""
    return (
        F.when(F.col("trade_date").isNull(), F.lit("no_date"))
        .when(F.col("order_id").isNull() & F.col("fee").isNull(), F.lit("split_bookkeeping"))
    )


def scan_degiro(rows: DataFrame, reason: str | None = None) -> DataFrame:
    """Type every export row: trade time, decimal price and fee, currencies kept beside them.

    With `reason`, a column of that name tells why a row is no trade.
    """
    ts = parse_timestamp(F.concat_ws(" ", "trade_date", "trade_time"), "day_first_minutes")
    ts = F.when(F.col("trade_date").isNotNull() & F.col("trade_time").isNotNull(), ts)
    return rows.select(
        "row_id",
        "account_id",
        "file_id",
        "line_no",
        ts.alias("ts"),
        "product",
        "isin",
        "quantity",
        parse_decimal(F.col("price")).alias("price"),
        "price_currency",
        parse_decimal(F.col("fee")).alias("fee"),
        "fee_currency",
        "order_id",
        *([_reason().alias(reason)] if reason else []),
    )


def scan_degiro_localized(rows: DataFrame) -> DataFrame:
    """One row per export file: its header language, account, row count and line range.

    Files whose rows disagree on the language report 'mixed'; on the account, the smallest.
    """
    return rows.groupBy("file_id").agg(
        F.when(F.count_distinct("lang") > 1, F.lit("mixed")).otherwise(F.min("lang")).alias("lang"),
        F.min("account_id").alias("account_id"),
        F.count(F.lit(1)).alias("data_rows"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ).select("file_id", "account_id", "lang", "data_rows", "first_line", "last_line")


def non_trade_reason(rows: DataFrame) -> DataFrame:
    """Every row with `reason` ('no_date', 'split_bookkeeping' or null) and `kept`."""
    return rows.withColumn("reason", _reason()).withColumn("kept", F.col("reason").isNull())


def drop_non_trades(rows: DataFrame) -> DataFrame:
    """Flag rows that are not trades: no date, or split bookkeeping (no order id, no fee)."""
    return non_trade_reason(rows).select("row_id", "kept", "reason")


def _with_transfer_rule(typed_kept: DataFrame, rules: DataFrame) -> DataFrame:
    """Typed rows with `rule_id`: the smallest skip rule removing the row, else null.

    A rule removes a row with no order id, in the rule's year, whose product starts with
    the rule's prefix. The rules of each year travel as one small broadcast array, so the
    check is a map-side join that neither shuffles nor multiplies rows.
    """
    by_year = dimension(
        rules.groupBy(F.col("tax_year").alias("_rule_year")).agg(
            F.collect_list(F.struct("rule_id", "name_prefix")).alias("_rules")
        )
    )
    joined = typed_kept.join(by_year, F.year("ts") == F.col("_rule_year"), "left")
    hits = F.filter(F.coalesce("_rules", F.array()), lambda r: F.col("product").startswith(r["name_prefix"]))
    rule = F.when(F.col("order_id").isNull() & (F.size(hits) > 0), F.array_min(F.transform(hits, lambda r: r["rule_id"])))
    return joined.withColumn("rule_id", rule).drop("_rule_year", "_rules")


def _transfer_matches(typed_kept: DataFrame, rules: DataFrame) -> DataFrame:
    """(row_id, rule_id) for rows a skip rule removes."""
    return _with_transfer_rule(typed_kept, rules).filter(F.col("rule_id").isNotNull()).select("row_id", "rule_id")


def exclude_transfers(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows removed as merger, acquisition or relisting transfers, with the smallest rule."""
    kept = non_trade_reason(rows).filter("kept")
    return _transfer_matches(scan_degiro(kept), rules)


def kept_trades(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Typed rows that are trades and not transfers (before the null checks of the ledger)."""
    typed = scan_degiro(non_trade_reason(rows).filter("kept").drop("reason", "kept"))
    return _with_transfer_rule(typed, rules).filter(F.col("rule_id").isNull()).drop("rule_id")


def with_seq(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Number the rows of each history from 1 in `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("seq", F.row_number().over(w).cast("bigint"))


def _readable() -> F.Column:
    return F.col("ts").isNotNull() & F.col("isin").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()


def clean_trades(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The trades of export rows in the ledger's columns, not numbered yet.

    The ISIN is the instrument and the fee is negated. Besides the ledger columns they carry
    `file_id`, `line_no` and `order_id` of the source line for the jobs that need export order
    or the order id. Each row depends on its own source row alone.
    """
    return _as_trades(kept_trades(rows, rules))


def _as_trades(typed: DataFrame) -> DataFrame:
    return typed.filter(_readable()).select(
        "account_id",
        F.col("isin").alias("instrument_id"),
        "row_id",
        F.col("product").alias("instrument_name"),
        "ts",
        F.col("quantity").cast("bigint").alias("quantity"),
        "price",
        F.col("price_currency").alias("currency"),
        F.coalesce(-F.col("fee"), F.lit(0)).cast("decimal(18,6)").alias("fee"),
        F.coalesce(F.col("fee_currency"), F.lit("EUR")).alias("fee_currency"),
        F.lit(1).alias("multiplier"),
        "file_id",
        "line_no",
        "order_id",
    )


def numbered(trades: DataFrame) -> DataFrame:
    """The ledger of `clean_trades`: `seq` numbers the trades of each history in order."""
    ledger = with_seq(trades, ("account_id", "instrument_id"), LEDGER_ORDER)
    return ledger.select(*LEDGER_COLUMNS, "file_id", "line_no", "order_id")


def normalize_degiro(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The trade ledger of the exports."""
    return numbered(clean_trades(rows, rules))


def _with_faults(typed: DataFrame, rates: DataFrame) -> DataFrame:
    """Typed trades with `codes`, the input rules that each breaks."""
    currencies = dimension(rates.select(F.col("currency").alias("known")).distinct())
    t = typed.join(currencies, typed["price_currency"] == currencies["known"], "left")
    return t.withColumn("codes", F.array_compact(F.array(
        F.when(F.col("known").isNull(), F.lit("unsupported_currency")),
        F.when(F.col("fee") > 0, F.lit("fee_positive")),
        F.when(F.col("fee_currency").isNotNull() & (F.col("fee_currency") != "EUR"), F.lit("fee_not_eur")),
        F.when(~_readable(), F.lit("bad_row")),
    ))).drop("known")


def degiro_validation(rows: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """Input-rule breaches of kept export rows, as (source, ref, code, severity, keys)."""
    flagged = _with_faults(kept_trades(rows, rules), rates).select("row_id", "account_id", "isin", F.explode("codes").alias("code"))
    return issue_rows(flagged, "deg", "row_id", F.col("code"), "error", "account_id", "isin")


def judged_rows(rows: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """Every export row, typed, with what is wrong with it: one pass for the ledger and all problems.

    `dropped` is why a row is no trade or no longer one (null for trades); `codes` are the input
    rules that a trade breaks. See `judged_ledger` and `judged_issues`.
    """
    typed = _with_faults(_with_transfer_rule(scan_degiro(rows, "reason"), rules), rates)
    transfer = F.when(F.col("rule_id").isNotNull(), F.lit("transfer_excluded"))
    return typed.withColumn("dropped", F.coalesce("reason", transfer)).drop("reason", "rule_id")


def judged_ledger(judged: DataFrame) -> DataFrame:
    """The trade ledger in rows of `judged_rows`."""
    return numbered(_as_trades(judged.filter(F.col("dropped").isNull())))


def judged_issues(judged: DataFrame) -> DataFrame:
    """The problems in rows of `judged_rows`: dropped rows for information, broken rules as errors."""
    dropped = F.col("dropped").isNotNull()
    codes = F.explode(F.when(dropped, F.array("dropped")).otherwise(F.col("codes")))
    severity = F.when(dropped, F.lit("info")).otherwise(F.lit("error"))
    found = judged.select("row_id", "account_id", "isin", severity.alias("severity"), codes.alias("code"))
    return issue_rows(found, "deg", "row_id", F.col("code"), F.col("severity"), "account_id", "isin")


def export_faults(rows: DataFrame) -> DataFrame:
    """(file_id, fault) for export files with a trade whose time cannot be read."""
    typed = scan_degiro(non_trade_reason(rows).filter("kept"))
    return typed.filter(F.col("ts").isNull()).select("file_id", F.lit("bad_time").alias("fault"))
