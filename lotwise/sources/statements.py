"""Multi-section broker statements, stored as one row per text line.

A statement holds several CSV tables told apart by their line prefix. For each file and
section the header is the last header line before the section's first data row; data
rows are checked against its width. Everything is joins and aggregates on file keys, so
a file is never gathered into one task.
"""

from __future__ import annotations

import weakref
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions import csv_fields, dimension, parse_decimal, parse_timestamp
from lotwise.functions.columns import parse_date
from lotwise.issues import issue_rows
from lotwise.session import materialize
from lotwise.sources.degiro import with_seq

STOCKS = "Stocks"
OPTIONS = "Equity and Index Options"
TRADE_HEADER = "Trades,Header,"
ACTION_HEADER = "Corporate Actions,Header,"
ACTION_DATA = "Corporate Actions,Data,Stocks"


def _trade_prefix(category: str) -> str:
    return f"Trades,Data,Order,{category},"


def _parsed(lines: DataFrame) -> DataFrame:
    """The header and data lines of trades and corporate actions, with their prefix as `kind` and split into fields."""
    prefixes = [TRADE_HEADER, ACTION_HEADER, ACTION_DATA, _trade_prefix(STOCKS), _trade_prefix(OPTIONS)]
    kind = F.coalesce(*[F.when(F.col("line").startswith(p), F.lit(p)) for p in prefixes])
    return lines.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "file_id", "line_no", "line_id", "account_id", "kind", csv_fields(F.col("line")).alias("fields")
    )


# Written parses per lines frame (see `parse_once`).
_WRITTEN: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()


def parse_once(lines: DataFrame) -> DataFrame:
    """Split the lines of `lines` into fields now and write them, for jobs that need rows and problems of all sections.

    What the other functions here read of this very frame then comes from the written table.
    """
    _WRITTEN[lines] = materialize(_parsed(lines))
    return lines


def _bind(lines: DataFrame, header_prefix: str, sections: dict[str, str]) -> dict[str, DataFrame]:
    """Bind each section's data rows to its header and check widths.

    Returns frames 'rows' (accepted rows with header and fields), 'fatal' (file and
    section with the line that made it fatal and a code) and 'skipped' (rows dropped).
    """
    parsed = _WRITTEN.get(lines)
    parsed = _parsed(lines) if parsed is None else parsed
    category = F.coalesce(*[F.when(F.col("kind") == prefix, F.lit(name)) for name, prefix in sections.items()])
    data = parsed.withColumn("category", category).filter(F.col("category").isNotNull())
    data = data.select("file_id", "line_no", "line_id", "account_id", "category", "fields")
    headers = parsed.filter(F.col("kind") == header_prefix).select(
        "file_id",
        F.col("line_no").alias("header_line"),
        F.transform("fields", lambda f: F.trim(f)).alias("header"),
    )
    # The first data row of each file and section, as plain numbers so the aggregates
    # stay hash-based; the header bound to it is found by its line number.
    first = data.groupBy("file_id", "account_id", "category").agg(
        F.min("line_no").alias("first_line"),
        F.min_by("line_id", "line_no").alias("first_id"),
        F.min_by(F.size("fields"), "line_no").alias("first_width"),
    )
    # Headers after the first data row are ignored; a section whose first data row comes
    # before any header keeps its row here with a null header.
    before = F.col("header_line") < F.col("first_line")
    bound_line = (
        first.join(headers.select("file_id", "header_line"), "file_id", "left")
        .groupBy("file_id", "account_id", "category", "first_line", "first_id", "first_width")
        .agg(F.max(F.when(before, F.col("header_line"))).alias("header_line"))
    )
    bound = bound_line.join(headers, ["file_id", "header_line"], "left")
    reason = (
        F.when(F.col("header").isNull(), F.lit("data_before_header"))
        .when(F.size("header") != F.col("first_width"), F.lit("bad_width_first"))
    )
    bound = bound.withColumn("fatal_code", reason)
    fatal = bound.filter(F.col("fatal_code").isNotNull()).select(
        "file_id", "account_id", "category", F.col("first_id").alias("line_id"), F.col("fatal_code").alias("code")
    )
    # The bound headers, one short row per file and section, are written once; the written
    # size then decides whether they are broadcast to the scan of the data rows.
    good = dimension(materialize(bound.filter(F.col("fatal_code").isNull()).select("file_id", "category", "header")))
    joined = data.join(good, ["file_id", "category"])
    width_ok = F.size("header") == F.size("fields")
    rows = joined.filter(width_ok).select("file_id", "line_no", "line_id", "account_id", "category", "header", "fields")
    skipped = joined.filter(~width_ok).select("file_id", "line_no", "line_id", "account_id", "category")
    return {"rows": rows, "fatal": fatal, "skipped": skipped, "headers": headers}


# Bound sections per lines frame, so the jobs reading one frame several times (the issue
# report reads the trade sections four times) bind and write its headers once.
_BOUND: "weakref.WeakKeyDictionary[DataFrame, dict[str, dict[str, DataFrame]]]" = weakref.WeakKeyDictionary()


def _sections(lines: DataFrame, header_prefix: str, sections: dict[str, str]) -> dict[str, DataFrame]:
    per_frame = _BOUND.setdefault(lines, {})
    if header_prefix not in per_frame:
        per_frame[header_prefix] = _bind(lines, header_prefix, sections)
    return per_frame[header_prefix]


def _trade_sections(lines: DataFrame) -> dict[str, DataFrame]:
    return _sections(lines, TRADE_HEADER, {STOCKS: _trade_prefix(STOCKS), OPTIONS: _trade_prefix(OPTIONS)})


def statement_sections(lines: DataFrame) -> DataFrame:
    """Accepted trade rows of every statement with their bound header and split fields."""
    return _trade_sections(lines)["rows"].select("file_id", "line_no", "account_id", "category", "header", "fields")


def statement_sections_issues(lines: DataFrame) -> DataFrame:
    parts = _trade_sections(lines)
    no_header = (
        lines.select("file_id", "account_id").groupBy("file_id").agg(F.min("account_id").alias("account_id"))
        .join(parts["headers"].select("file_id").distinct(), "file_id", "left_anti")
    )
    return (
        issue_rows(parts["fatal"], "ibkr", "line_id", F.col("code"), "error")
        .unionByName(issue_rows(parts["skipped"], "ibkr", "line_id", "bad_width", "warning"))
        .unionByName(issue_rows(no_header, "ibkr_file", "file_id", "no_trades_header", "error"))
    )


def _by_name(name: str) -> F.Column:
    pos = F.array_position("header", name)
    return F.when(pos > 0, F.element_at("fields", pos.cast("int")))


# Columns of a trade section that are read, by the names that headers give them.
_TRADE_FIELDS = {
    "currency": "Currency", "symbol": "Symbol", "time_text": "Date/Time", "quantity": "Quantity", "price": "T. Price", "fee": "Comm/Fee",
}


def _typed_trades(rows: DataFrame) -> DataFrame:
    # Fields are looked up first, as typing reads a text several times.
    texts = rows.select("file_id", "line_no", "line_id", "account_id", "category", *[_by_name(name).alias(c) for c, name in _TRADE_FIELDS.items()])
    return texts.select(
        "file_id",
        "line_no",
        "line_id",
        "account_id",
        "category",
        "currency",
        "symbol",
        "time_text",
        parse_timestamp(F.col("time_text"), "statement").alias("ts"),
        *[parse_decimal(F.col(c), thousands=True).alias(c) for c in ("quantity", "price", "fee")],
    )


TRADE_COLUMNS = ("file_id", "line_no", "account_id", "currency", "symbol", "ts", "quantity", "price", "fee")


def typed_statement_trades(lines: DataFrame) -> DataFrame:
    """Typed order rows of both categories, with `line_id` and `category` kept; written once after `parse_once`."""
    sections = _trade_sections(lines)
    if "typed" not in sections:
        typed = _typed_trades(sections["rows"])
        sections["typed"] = materialize(typed) if lines in _WRITTEN else typed
    return sections["typed"]


def scan_ibkr_stocks(lines: DataFrame) -> DataFrame:
    """Typed stock order rows: six columns by header name."""
    return typed_statement_trades(lines).filter(F.col("category") == STOCKS).select(*TRADE_COLUMNS)


def scan_ibkr_options(lines: DataFrame) -> DataFrame:
    """Typed equity and index option order rows, typed exactly as stock rows."""
    return typed_statement_trades(lines).filter(F.col("category") == OPTIONS).select(*TRADE_COLUMNS)


def scan_ibkr_issues(lines: DataFrame) -> DataFrame:
    """Unreadable trade times become null and are reported as warnings."""
    bad = typed_statement_trades(lines).filter(F.col("ts").isNull())
    return issue_rows(bad, "ibkr", "line_id", "bad_time", "warning", "account_id", "symbol")


def normalize_ibkr(lines: DataFrame) -> DataFrame:
    """Statement ledger: symbol as id and name, whole shares, fee negated, ordered `seq`."""
    t = typed_statement_trades(lines).filter(
        F.col("ts").isNotNull() & F.col("symbol").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    )
    option = F.col("category") == OPTIONS
    ledger = t.select(
        "account_id",
        F.when(option, F.lit("option")).otherwise(F.lit("stock")).alias("asset"),
        F.col("symbol").alias("instrument_id"),
        "file_id",
        "line_no",
        "line_id",
        F.col("symbol").alias("instrument_name"),
        "ts",
        F.col("quantity").cast("bigint").alias("quantity"),
        "price",
        "currency",
        F.coalesce(-F.col("fee"), F.lit(0)).cast("decimal(18,6)").alias("fee"),
        F.col("currency").alias("fee_currency"),
        F.when(option, F.lit(100)).otherwise(F.lit(1)).alias("multiplier"),
    )
    return with_seq(ledger, ("account_id", "asset", "instrument_id"), ("ts", "file_id", "line_no")).select(
        "account_id", "asset", "instrument_id", "seq", "file_id", "line_no", "instrument_name", "ts",
        "quantity", "price", "currency", "fee", "fee_currency", "multiplier", "line_id",
    )


def normalize_ibkr_issues(lines: DataFrame) -> DataFrame:
    t = typed_statement_trades(lines).filter(
        F.col("quantity").isNotNull() & (F.col("quantity") != F.col("quantity").cast("bigint"))
        & F.col("ts").isNotNull() & F.col("symbol").isNotNull() & F.col("price").isNotNull()
    )
    return issue_rows(t, "ibkr", "line_id", "fractional_quantity", "warning", "account_id", "symbol")


def statement_validation(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Input-rule breaches of statement order rows: currency, refunds, unreadable rows."""
    t = typed_statement_trades(lines)
    currencies = dimension(rates.select(F.col("currency").alias("known")).distinct())
    t = t.join(currencies, t["currency"] == currencies["known"], "left")
    codes = F.array_compact(F.array(
        F.when(F.col("known").isNull(), F.lit("unsupported_currency")),
        F.when(
            F.col("ts").isNull() | F.col("symbol").isNull() | F.col("quantity").isNull() | F.col("price").isNull(),
            F.lit("bad_row"),
        ),
        F.when(F.col("fee") > 0, F.lit("fee_refund")),
    ))
    flagged = t.select("line_id", "account_id", "symbol", F.explode(codes).alias("code"))
    severity = F.when(F.col("code") == "fee_refund", F.lit("warning")).otherwise(F.lit("error"))
    return issue_rows(flagged, "ibkr", "line_id", F.col("code"), severity, "account_id", "symbol")


def _action_sections(lines: DataFrame) -> dict[str, DataFrame]:
    return _sections(lines, ACTION_HEADER, {"Stocks": ACTION_DATA})


def scan_corporate_actions(lines: DataFrame) -> DataFrame:
    """Stock corporate action rows of the statements, typed by header name."""
    rows = _action_sections(lines)["rows"]
    return rows.select(
        "file_id",
        "line_no",
        "line_id",
        "account_id",
        _by_name("Currency").alias("currency"),
        parse_date(_by_name("Report Date")).alias("report_date"),
        parse_timestamp(_by_name("Date/Time"), "statement").alias("ts"),
        _by_name("Description").alias("description"),
        parse_decimal(_by_name("Quantity"), thousands=True).alias("quantity"),
    )


def scan_corporate_actions_issues(lines: DataFrame) -> DataFrame:
    parts = _action_sections(lines)
    return issue_rows(parts["fatal"], "ibkr", "line_id", F.col("code"), "error").unionByName(
        issue_rows(parts["skipped"], "ibkr", "line_id", "bad_width", "warning")
    )


# Symbol before the first bracket; a 12-character identifier of capitals and digits inside it.
_ACTION_ID = r"^([^(]*)\(\s*([A-Z0-9]{12})\s*\)"
# 'Split N for M' with whole numbers, any case, as separate words; '1.5 for 3' is no match.
_SPLIT_RATIO = r"(?i)\bsplit\s+(\d+)\s+for\s+(\d+)(?![.,]?\d)\b"


def _parsed_actions(lines: DataFrame) -> DataFrame:
    changes = F.coalesce(F.col("description").contains("CUSIP/ISIN Change"), F.lit(False))
    actions = scan_corporate_actions(lines).filter(~changes)
    symbol = F.regexp_replace(F.regexp_extract("description", _ACTION_ID, 1), r"^\s+|\s+$", "")
    isin = F.regexp_extract("description", _ACTION_ID, 2)
    ok = F.col("description").rlike(_ACTION_ID) & (symbol != "")
    return actions.withColumn("symbol", F.when(ok, symbol)).withColumn("parsed_isin", F.when(ok, isin))


def _identified(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    parsed = _parsed_actions(lines).filter(F.col("symbol").isNotNull())
    o = dimension(overrides.select("symbol", F.col("isin").alias("override_isin")))
    return parsed.join(o, "symbol", "left").withColumn("isin", F.coalesce("override_isin", "parsed_isin"))


def action_identifiers(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Symbol and ISIN of each corporate action; overrides replace the ISIN by symbol."""
    return _identified(lines, overrides).select(
        "file_id", "line_no", "line_id", "symbol", "isin", "report_date", "currency", "description"
    )


def action_identifiers_issues(lines: DataFrame) -> DataFrame:
    bad = _parsed_actions(lines).filter(F.col("symbol").isNull())
    return issue_rows(bad, "ibkr", "line_id", "no_isin", "error")


def _ratios(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    ids = _identified(lines, overrides)
    n = F.regexp_extract("description", _SPLIT_RATIO, 1).try_cast("bigint")
    m = F.regexp_extract("description", _SPLIT_RATIO, 2).try_cast("bigint")
    hit = F.col("description").rlike(_SPLIT_RATIO)
    return ids.withColumn("numerator", F.when(hit, n)).withColumn("denominator", F.when(hit, m))


def timed_splits(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """The rows of `split_ratios` with the time of their corporate action as `ts`."""
    return _ratios(lines, overrides).filter(F.col("numerator").isNotNull() & F.col("denominator").isNotNull()).select(
        "file_id", "line_no", "symbol", "isin", "report_date", "currency", "description", "numerator", "denominator", "ts"
    )


def split_ratios(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Split table rows from 'Split N for M' action descriptions; duplicates stay."""
    return timed_splits(lines, overrides).drop("ts")


def split_ratios_issues(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    bad = _ratios(lines, overrides).filter(F.col("numerator").isNull() | F.col("denominator").isNull())
    return issue_rows(bad, "ibkr", "line_id", "no_ratio", "error", "account_id", "symbol")


def statement_faults(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """(file_id, fault) for what makes a statement file unfit: a trade or action section that
    cannot be read, and corporate actions without a readable ISIN or split ratio."""
    trades = _trade_sections(lines)
    named = F.when(F.col("category") == OPTIONS, F.lit("options")).otherwise(F.lit("stocks"))
    headless = lines.select("file_id").distinct().join(trades["headers"].select("file_id").distinct(), "file_id", "left_anti")
    ratios = _ratios(lines, overrides).filter(F.col("numerator").isNull() | F.col("denominator").isNull())
    parts = [
        trades["fatal"].select("file_id", named.alias("fault")),
        headless.select("file_id", F.explode(F.array(F.lit("stocks"), F.lit("options"))).alias("fault")),
        _action_sections(lines)["fatal"].select("file_id", F.lit("actions").alias("fault")),
        _parsed_actions(lines).filter(F.col("symbol").isNull()).select("file_id", F.lit("no_isin").alias("fault")),
        ratios.select("file_id", F.lit("no_ratio").alias("fault")),
    ]
    return reduce(DataFrame.unionByName, parts)
