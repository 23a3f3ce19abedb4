"""Operators on the trade ledger itself: cuts, selections, lookups and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise import HISTORY
from lotwise.functions import dimension
from lotwise.issues import issue_rows


def ledger_as_of(ledger: DataFrame, tax_year: int = 2024) -> DataFrame:
    """Rows before 1 January of `tax_year + 1`; earlier years are kept in full."""
    return ledger.filter(F.col("ts") < F.make_timestamp_ntz(F.lit(tax_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def select_instruments(ledger: DataFrame, allow: list[str] | None = None, deny: list[str] | tuple = ()) -> DataFrame:
    """Rows whose instrument is on `allow` (all when None) and not on `deny`; exact match."""
    out = ledger
    if allow is not None:
        out = out.filter(F.col("instrument_id").isin(list(allow)))
    if deny:
        out = out.filter(~F.col("instrument_id").isin(list(deny)))
    return out


def _prefix_table(ledger: DataFrame, prefixes: list[str]) -> DataFrame:
    every = F.array(*[F.lit(x) for x in sorted(set(prefixes))]).cast("array<string>")
    return ledger.sparkSession.range(1).select(F.explode(every).alias("prefix"))


def _with_prefix(names: DataFrame, prefixes: list[str]) -> DataFrame:
    """`names` with each `prefix` that their `instrument_name` starts with.

    Names are cut to the lengths that prefixes have, so prefixes are found by equality, however many there are.
    """
    lengths = F.array(*[F.lit(n) for n in sorted({len(x) for x in prefixes})]).cast("array<int>")
    cut = names.withColumn("length", F.explode(lengths)).where(F.length("instrument_name") >= F.col("length"))
    cut = cut.withColumn("prefix", F.substring("instrument_name", F.lit(1), F.col("length"))).drop("length")
    return cut.join(dimension(_prefix_table(names, prefixes)), "prefix")


def _wanted_prefixes(ledger: DataFrame, prefixes: list[str]) -> DataFrame:
    """Every prefix for every account."""
    # One row with all prefixes.
    every = F.broadcast(_prefix_table(ledger, prefixes).agg(F.collect_list("prefix").alias("prefixes")))
    return ledger.select("account_id").distinct().crossJoin(every).select("account_id", F.explode("prefixes").alias("prefix"))


def instrument_by_prefix(ledger: DataFrame, prefixes: list[str]) -> DataFrame:
    """Per account and prefix, the instrument of the first row in export order whose name
    starts with the prefix; `found` false and a null id when none does.
    """
    order = F.struct("file_id", "line_no")
    names = ledger.groupBy("account_id", "instrument_name").agg(F.min(F.struct(order, "instrument_id")).alias("first"))
    hits = _with_prefix(names, prefixes).groupBy("account_id", "prefix").agg(F.min("first")["instrument_id"].alias("instrument_id"))
    return (
        _wanted_prefixes(ledger, prefixes).join(hits, ["account_id", "prefix"], "left")
        .select("account_id", "prefix", "instrument_id", F.col("instrument_id").isNotNull().alias("found"))
    )


def instrument_by_prefix_issues(ledger: DataFrame, prefixes: list[str], ref: str = "row_id") -> DataFrame:
    """Prefixes that no name of an account starts with; they refer to the account's first row."""
    # Whether a name exists needs no order, so the ledger shrinks to its distinct names before anything is sorted.
    names = ledger.where(F.col("instrument_id").isNotNull()).select("account_id", "instrument_name").distinct()
    missing = _wanted_prefixes(ledger, prefixes).join(_with_prefix(names, prefixes), ["account_id", "prefix"], "left_anti")
    missing = missing.groupBy("account_id").agg(F.concat_ws(" ", F.sort_array(F.collect_list("prefix"))).alias("prefixes"))
    rows = missing.join(ledger.groupBy("account_id").agg(F.min(ref).alias("ref")), "account_id")
    return issue_rows(rows, "prefix", "ref", "prefix_not_found", "error", detail=F.col("prefixes"))


def active_instruments(ledger: DataFrame, tax_year: int = 2024) -> DataFrame:
    """Histories with a trade in `tax_year`: the number of such rows and the first trade time."""
    in_year = F.year("ts") == tax_year
    return (
        ledger.groupBy(*HISTORY)
        .agg(F.count_if(in_year).alias("trades"), F.min("ts").alias("first_ts"))
        .filter(F.col("trades") > 0)
    )


def instrument_names(ledger: DataFrame) -> DataFrame:
    """Display name (first in export order) and the number of distinct names per history."""
    order = F.struct("file_id", "line_no") if "file_id" in ledger.columns else F.col("seq")
    return ledger.groupBy(*HISTORY).agg(
        F.min_by("instrument_name", order).alias("instrument_name"),
        F.count_distinct("instrument_name").alias("names"),
    )


def instrument_names_issues(ledger: DataFrame, ref: str) -> DataFrame:
    several = (
        ledger.groupBy(*HISTORY)
        .agg(F.count_distinct("instrument_name").alias("names"), F.min(ref).alias(ref))
        .filter(F.col("names") > 1)
    )
    return issue_rows(several, "names", ref, "several_names", "warning", "account_id", "instrument_id")


def net_position(ledger: DataFrame, prefix: str) -> DataFrame:
    """Net signed share count per account over instruments whose name starts with `prefix`."""
    return (
        ledger.filter(F.col("instrument_name").startswith(prefix))
        .groupBy("account_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )


TRADE_KEY = (
    "account_id", "instrument_id", "ts", "quantity", "price", "currency", "fee", "fee_currency", "order_id",
)


MERGED_COLUMNS = ("account_id", "instrument_id", "ts", "quantity", "price", "order_id", "copy", "row_id")
# A merged ledger table keeps, per kept copy, where its row came from, so later files can
# be merged into it without the files merged before.
MERGE_STATE = (*TRADE_KEY, "copy", "row_id", "exported_at", "file_id", "line_no")


def _kept_copies(numbered: DataFrame) -> DataFrame:
    """Per (trade key, copy), the row of the earliest-exported file (then file_id, line_no)."""
    origin = F.struct("exported_at", "file_id", "line_no")
    return numbered.groupBy(*TRADE_KEY, "copy").agg(
        F.min_by(F.struct("row_id", "exported_at", "file_id", "line_no"), origin).alias("kept")
    ).select(*TRADE_KEY, "copy", "kept.*")


def merge_state(ledger: DataFrame, exported: DataFrame) -> DataFrame:
    """The merged-ledger table of the given rows (`exported` maps file_id to exported_at).

    Copy c of a trade key is the c-th row of that key, by line, within a file; a file
    holding k rows of a key holds copies 1 to k. The merged ledger keeps every copy held by
    some file, from the earliest-exported file holding it, so a key appears as often as in
    the file holding most copies of it.
    """
    files = exported.groupBy("file_id").agg(F.min("exported_at").alias("exported_at"))
    # Equal trades lie in one history, so one shuffle by it serves every step.
    rows = ledger.join(files, "file_id", "left").repartition(*HISTORY)
    within = Window.partitionBy(*TRADE_KEY, "file_id").orderBy("line_no")
    return _kept_copies(rows.withColumn("copy", F.row_number().over(within)))


def upsert_exports(merged: DataFrame, ledger: DataFrame, exported: DataFrame) -> DataFrame:
    """The merged-ledger table `merged` (of MERGE_STATE columns) with more files merged in.

    The earliest file holding a copy among all files is the earlier of the earliest among
    the files merged before and among the new ones, so merging file by file gives the same
    table as merging every file at once. Only the new rows are numbered.
    """
    new = merge_state(ledger, exported).select(*MERGE_STATE)
    return _kept_copies(merged.select(*MERGE_STATE).unionByName(new)).select(*MERGE_STATE)


def merge_exports(ledger: DataFrame, exported: DataFrame) -> DataFrame:
    """One ledger from overlapping re-exports (see `merge_state`), one row per kept copy."""
    return merge_state(ledger, exported).select(*MERGED_COLUMNS)


def year_end_positions(ledger: DataFrame, replayed: DataFrame, last_year: int = 2025) -> DataFrame:
    """Open long and short quantity per history at the end of each year after matching.

    Built from events: each buy adds to long and each sale to short in its own year; each
    match removes its quantity from the buy's long and the sale's short in the year its
    later side happens. A running sum over the years gives the positions.
    """
    m = replayed.filter(F.col("kind") == "match")
    closes = F.year(F.greatest("sale_ts", "buy_ts"))
    events = (
        ledger.select(
            *HISTORY,
            F.year("ts").alias("year"),
            F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(F.lit(0)).alias("long"),
            F.when(F.col("quantity") < 0, -F.col("quantity")).otherwise(F.lit(0)).alias("short"),
        )
        .unionByName(m.select(*HISTORY, closes.alias("year"), (-F.col("quantity")).alias("long"), (-F.col("quantity")).alias("short")))
    )
    per_year = events.groupBy(*HISTORY, "year").agg(F.sum("long").alias("d_long"), F.sum("short").alias("d_short"))
    first = per_year.groupBy(*HISTORY).agg(F.min("year").alias("first_year"))
    years = F.sequence(F.col("first_year"), F.lit(last_year))
    grid = first.where(F.col("first_year") <= last_year).select(*HISTORY, F.explode(years).alias("year"))
    w = Window.partitionBy(*HISTORY).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_year, [*HISTORY, "year"], "left").select(
        *HISTORY,
        "year",
        F.sum(F.coalesce("d_long", F.lit(0))).over(w).cast("bigint").alias("long"),
        F.sum(F.coalesce("d_short", F.lit(0))).over(w).cast("bigint").alias("short"),
    )
    return filled.filter((F.col("long") > 0) | (F.col("short") > 0))
