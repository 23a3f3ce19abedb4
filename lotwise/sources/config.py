"""Small configuration tables: the split list, strategy schedules and yearly rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.issues import issue_rows

SPLIT_COLUMNS = ("split_id", "symbol", "isin", "report_date", "numerator", "denominator")


def scan_splits(split_list: DataFrame) -> DataFrame:
    """Known splits, duplicates kept; the free-form `date_time` column is never read."""
    return split_list.select(*SPLIT_COLUMNS)


# Text as it is: outer white space and line breaks stay, and a quote inside quotes is doubled.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True}

# Header of a split table written as CSV: the split list's columns under their export names.
SPLIT_CSV_SCHEMA = (
    "Currency string, `Report Date` date, `Date/Time` string, Description string, Symbol string, "
    "ISIN string, Numerator bigint, Denominator bigint"
)


def read_split_csv(spark: SparkSession, path: str) -> DataFrame:
    """A split table written as CSV, in the split list's layout for `scan_splits`.

    The CSV carries no id; `split_id` is a hash of the row, so exact copies share one and
    collapse as duplicates of one split.
    """
    raw = spark.read.options(**CSV_OPTIONS).schema(SPLIT_CSV_SCHEMA).csv(path)
    out = raw.select(
        F.col("Currency").alias("currency"),
        F.col("`Report Date`").alias("report_date"),
        F.col("`Date/Time`").alias("date_time"),
        F.col("Description").alias("description"),
        F.col("Symbol").alias("symbol"),
        F.col("ISIN").alias("isin"),
        F.col("Numerator").alias("numerator"),
        F.col("Denominator").alias("denominator"),
    )
    return out.withColumn("split_id", F.abs(F.xxhash64(*out.columns)))


def _latest_files(strategy_files: DataFrame) -> DataFrame:
    w = Window.partitionBy("account_id").orderBy(F.col("file_id").desc())
    return (
        strategy_files.withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select("account_id", "file_id", "content")
        .withColumn("schedule", F.from_json("content", "map<string,string>"))
    )


# A JSON object whose values are all strings.
_STRING_OBJECT = r'^\s*\{\s*(?:"(?:[^"\\]|\\.)*+"\s*:\s*"(?:[^"\\]|\\.)*+"\s*(?:,\s*(?=")|(?=\})))*+\}\s*$'


def _schedule_is_readable() -> F.Column:
    """True for an object of distinct integer-like keys to strings."""
    years = F.transform(F.map_keys("schedule"), lambda k: k.try_cast("int"))
    plain = F.forall(F.map_keys("schedule"), lambda k: k.try_cast("int").isNotNull() & (F.trim(k) == k))
    distinct = F.size(F.array_distinct(years)) == F.size(years)
    return F.coalesce(F.col("schedule").isNotNull() & F.col("content").rlike(_STRING_OBJECT) & plain & distinct, F.lit(False))


def scan_strategies(
    strategy_files: DataFrame,
    accounts: DataFrame,
    tax_year: int = 2024,
    strategy: str = "fifo",
) -> DataFrame:
    """Year-to-strategy schedule of every account in `accounts` (a frame with `account_id`).

    An account with files uses the one with the largest file_id; its JSON object gives one
    row per key. An account without a file gets FIFO for the year before `tax_year` and
    `strategy` for `tax_year`. Unreadable files give the account no rows.
    """
    files = _latest_files(strategy_files)
    readable = files.filter(_schedule_is_readable())
    scheduled = readable.select(
        "account_id", F.explode("schedule").alias("year_text", "strategy")
    ).select("account_id", F.col("year_text").cast("int").alias("year"), "strategy")
    without = accounts.select("account_id").distinct().join(files.select("account_id"), "account_id", "left_anti")
    defaults = without.select(
        "account_id",
        F.explode(
            F.array(
                F.struct(F.lit(tax_year - 1).alias("year"), F.lit("fifo").alias("strategy")),
                F.struct(F.lit(tax_year).alias("year"), F.lit(strategy).alias("strategy")),
            )
        ).alias("s"),
    ).select("account_id", "s.year", "s.strategy")
    return scheduled.unionByName(defaults)


def scan_strategies_issues(strategy_files: DataFrame) -> DataFrame:
    bad = _latest_files(strategy_files).filter(~_schedule_is_readable())
    return issue_rows(bad, "strategy_file", "file_id", "bad_schedule", "error")


def fx_rates(fx_yearly: DataFrame) -> DataFrame:
    """One rate per (currency, year); copies of a row collapse to one."""
    return fx_yearly.groupBy("currency", "year").agg(F.min("rate").alias("rate"))
