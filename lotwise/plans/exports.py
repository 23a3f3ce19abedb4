"""Report sinks: results, pairings, summaries, issues and split tables written as CSV.

Writers run on the executors (`DataFrame.write`), partitioned by tax year where the
output is per year. A writer never replaces an existing folder: writing where output
already is fails. The returned frames are read back from the written files, so the
round trip itself is what a caller sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.operators import reports
from lotwise.plans.gains import GainsRun
from lotwise.session import materialize
from lotwise.sources import config


def _write_csv(df: DataFrame, path: str, partition: str | None = "tax_year") -> None:
    writer = df.write.mode("errorifexists").options(**config.CSV_OPTIONS)
    if partition:
        writer = writer.partitionBy(partition)
    writer.csv(path)


def _counts(spark: SparkSession, path: str, kind: str) -> DataFrame:
    back = spark.read.options(**config.CSV_OPTIONS).csv(path)
    return back.groupBy(F.col("tax_year").cast("int").alias("tax_year")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(kind).alias("kind"), "tax_year", "rows"
    )


def pairings_with_year(run: GainsRun) -> DataFrame:
    """The audit trail with the tax year of each pair: the year its sale closes."""
    audit = reports.pairing_audit(run.adjusted, run.valued)
    year = F.year(F.coalesce("close_ts", "ts"))
    per_pair = audit.filter(F.col("side") == "close").select(
        "account_id", "instrument_id", "pair_id", year.cast("int").alias("tax_year")
    )
    return audit.join(per_pair, ["account_id", "instrument_id", "pair_id"])


def export_reports(
    run: GainsRun,
    results: DataFrame,
    out_dir: str,
    asset: str = "stock",
    strategy_label: str = "scheduled",
) -> DataFrame:
    """Write results and the pairings of all years as CSV partitioned by tax_year, labelled as data.

    Returns (kind, tax_year, rows) read back from the files. Years without pairings, and
    a run without any, get no pairings folder.
    """
    spark = results.sparkSession
    labels = {
        "asset": F.lit(asset),
        "strategy": F.lit(strategy_label),
        "break_even": F.lit(run.options.break_even),
        "holding_test": F.lit(run.options.holding_test),
    }
    _write_csv(results.withColumns(labels), f"{out_dir}/results")
    counts = _counts(spark, f"{out_dir}/results", "results")
    pairs = materialize(pairings_with_year(run))
    if not pairs.isEmpty():
        _write_csv(pairs.withColumns(labels), f"{out_dir}/pairings")
        counts = counts.unionByName(_counts(spark, f"{out_dir}/pairings", "pairings"))
    return counts


def write_side_outputs(run: GainsRun, results: DataFrame, issues: DataFrame, out_dir: str) -> None:
    """Account tax summary and issues beside the results."""
    _write_csv(reports.tax_summary(results.select(*reports.RESULT_COLUMNS)), f"{out_dir}/tax_summary")
    _write_csv(issues, f"{out_dir}/issues", partition=None)


def export_splits(split_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write split rows as CSV in the split-table layout, without the quantity.

    The output is a folder of CSV part files with a header each, so no task holds the whole
    table; `config.read_split_csv` loads it for `scan_splits`. Returns the written rows as
    loaded back, each with the file_id and line_no of its source statement line (copies of
    one split are interchangeable). `Date/Time` is the time of the corporate action.
    """
    spark = split_rows.sparkSession
    out = split_rows.select(
        F.col("currency").alias("Currency"),
        F.date_format("report_date", "yyyy-MM-dd").alias("Report Date"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("Date/Time"),
        F.col("description").alias("Description"),
        F.col("symbol").alias("Symbol"),
        F.col("isin").alias("ISIN"),
        F.col("numerator").alias("Numerator"),
        F.col("denominator").alias("Denominator"),
    )
    path = f"{out_dir}/splits"
    _write_csv(out, path, partition=None)
    back = config.read_split_csv(spark, path)
    # Nulls are equal inside a struct, so rows with missing values find their source too.
    key = F.struct("symbol", "isin", "report_date", "numerator", "denominator", "description", "currency")
    copy = lambda *order: F.row_number().over(Window.partitionBy("_key").orderBy(*order))
    back = back.withColumn("_key", key).withColumn("_copy", copy("date_time"))
    src = split_rows.withColumn("_key", key).withColumn("_copy", copy("ts", "file_id", "line_no"))
    return back.join(src.select("_key", "_copy", "file_id", "line_no"), ["_key", "_copy"]).select(
        "file_id", "line_no", "symbol", "isin", "report_date", "numerator", "denominator"
    )
