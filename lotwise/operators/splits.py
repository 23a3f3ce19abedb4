"""Stock splits: which splits apply to a history, and trades restated in today's shares.

The split table is a small dimension; each history's splits are gathered into one short,
ordered array and joined to its trades, and the restatement is a higher-order
`aggregate` over that array, so it runs in whole-stage code without a Python step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise import HISTORY
from lotwise.functions import dimension
from lotwise.issues import issue_rows


def applicable_splits(ledger: DataFrame, splits: DataFrame, key: str = "isin") -> DataFrame:
    """Per history, the splits dated after its first trade, one per date, numbered by date.

    `key` names the split column matched against instrument_id: 'isin' for an ISIN-keyed
    ledger, 'symbol' for a symbol-keyed one.
    """
    firsts = ledger.groupBy(*HISTORY).agg(F.min("ts").alias("first_ts"))
    one_per_date = splits.groupBy(F.col(key).alias("instrument_id"), "report_date").agg(
        F.min_by(F.struct("split_id", "numerator", "denominator"), "split_id").alias("s")
    )
    s = dimension(one_per_date.select("instrument_id", "report_date", "s.*"))
    hits = firsts.join(s, "instrument_id").filter(F.col("report_date").cast("timestamp_ntz") > F.col("first_ts"))
    w = Window.partitionBy(*HISTORY).orderBy("report_date")
    return hits.select(
        *HISTORY,
        F.row_number().over(w).alias("step"),
        "split_id",
        "report_date",
        "numerator",
        "denominator",
    )


def _with_later_splits(ledger: DataFrame, applicable: DataFrame, how: str = "left") -> DataFrame:
    """Ledger rows with the `splits` after their date in order; null for histories without any."""
    per_history = applicable.groupBy(*HISTORY).agg(
        F.array_sort(F.collect_list(F.struct("step", "report_date", "numerator", "denominator"))).alias("splits")
    )
    joined = ledger.join(dimension(per_history), list(HISTORY), how)
    later = F.filter("splits", lambda s: (s["report_date"] > F.to_date("ts")) & (s["numerator"] != s["denominator"]))
    return joined.withColumn("splits", later)


def _restate(joined: DataFrame) -> DataFrame:
    """Rows of `_with_later_splits` with their splits applied step by step.

    Adds `adj_quantity`, `adj_price`, `split_ratio` and, for rows where a step would leave a
    fraction of a share, `fail_step` and `quantity_before`.
    """
    # Price as a whole number of millionths, so each step rounds half-even exactly.
    start = F.struct(
        F.col("quantity").cast("decimal(38,0)").alias("q"),
        (F.col("price") * 1_000_000).cast("decimal(38,0)").alias("p"),
        F.lit(1).cast("decimal(38,0)").alias("num"),
        F.lit(1).cast("decimal(38,0)").alias("den"),
        F.lit(None).cast("int").alias("fail_step"),
        F.lit(None).cast("decimal(38,0)").alias("q_before"),
    )

    def step(acc, s):
        n = s["numerator"].cast("decimal(38,0)")
        m = s["denominator"].cast("decimal(38,0)")
        failed = acc["fail_step"].isNotNull()
        fraction = (acc["q"] * n) % m != 0
        pm = acc["p"] * m
        quo = F.floor(pm / n).cast("decimal(38,0)")
        rem = pm - quo * n
        rounded = (
            F.when(rem * 2 > n, quo + 1)
            .when((rem * 2 == n) & (quo % 2 != 0), quo + 1)
            .otherwise(quo)
        ).cast("decimal(38,0)")
        apply = ~failed & ~fraction
        return F.struct(
            F.when(apply, (acc["q"] * n / m).cast("decimal(38,0)")).otherwise(acc["q"]).alias("q"),
            F.when(apply, rounded).otherwise(acc["p"]).alias("p"),
            F.when(apply, (acc["num"] * n).cast("decimal(38,0)")).otherwise(acc["num"]).alias("num"),
            F.when(apply, (acc["den"] * m).cast("decimal(38,0)")).otherwise(acc["den"]).alias("den"),
            F.when(~failed & fraction, s["step"]).otherwise(acc["fail_step"]).alias("fail_step"),
            F.when(~failed & fraction, acc["q"]).otherwise(acc["q_before"]).alias("q_before"),
        )

    # Most trades have no later splits and go without the steps.
    split = F.coalesce(F.size("splits") > 0, F.lit(False))
    ratio = F.col("_acc.num").cast("decimal(20,0)") / F.col("_acc.den").cast("decimal(20,0)")
    return (
        joined.withColumn("_acc", F.when(split, F.aggregate("splits", start, step)))
        .withColumns(
            {
                "adj_quantity": F.when(split, F.col("_acc.q").cast("bigint")).otherwise(F.col("quantity")),
                "adj_price": F.when(split, (F.col("_acc.p") / 1_000_000).cast("decimal(18,6)")).otherwise(F.col("price")),
                "split_ratio": F.when(split, ratio.cast("decimal(38,18)")).otherwise(F.lit(1).cast("decimal(38,18)")),
                "fail_step": F.col("_acc.fail_step"),
                "quantity_before": F.col("_acc.q_before").cast("bigint"),
            }
        )
        .drop("splits", "_acc")
    )


def _fractional(ledger: DataFrame, applicable: DataFrame) -> DataFrame:
    """Rows of `_with_later_splits` where a split step would leave a fraction of a share.

    Only quantities are followed, which is far less work than restating the trades.
    """
    def step(quantity, s):
        shares = quantity * s["numerator"].cast("decimal(38,0)")
        parts = s["denominator"].cast("decimal(38,0)")
        return F.when(shares % parts == 0, (shares / parts).cast("decimal(38,0)"))

    whole = F.aggregate("splits", F.col("quantity").cast("decimal(38,0)"), step)
    return _with_later_splits(ledger, applicable, "inner").filter(whole.isNull())


def fractional_split_check(ledger: DataFrame, applicable: DataFrame) -> DataFrame:
    """Rows where a split step would leave a fraction of a share: the step and prior quantity."""
    return _restate(_fractional(ledger, applicable)).select(
        *HISTORY, "seq", F.col("fail_step").alias("step"), "quantity_before"
    )


def without_failed(ledger: DataFrame, failed: DataFrame) -> DataFrame:
    """The ledger without the trades of `failed` histories from their year `since` on."""
    rows = ledger.join(dimension(failed.select(*HISTORY, "since")), list(HISTORY), "left")
    return rows.filter(F.col("since").isNull() | (F.year("ts") < F.col("since"))).drop("since")


def split_adjust(ledger: DataFrame, applicable: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Trades restated for later splits; histories with a fractional step are left out.

    The result has the ledger's columns with quantity and price restated, plus
    `split_ratio`. `failed` may give the histories to leave out, each from its year `since`
    on, when they are already known (a small written table is then broadcast after a size
    check); otherwise they are found here and left out as a whole.
    """
    if failed is not None:
        ledger = without_failed(ledger, failed)
    ok = r = _restate(_with_later_splits(ledger, applicable))
    if failed is None:
        bad = r.groupBy(*HISTORY).agg(F.max(F.col("fail_step").isNotNull()).alias("failed"))
        ok = r.join(bad.filter(~F.col("failed")).select(*HISTORY), list(HISTORY), "left_semi")
    return ok.drop("quantity", "price", "fail_step", "quantity_before").withColumnsRenamed(
        {"adj_quantity": "quantity", "adj_price": "price"}
    )


def split_failures(ledger: DataFrame, applicable: DataFrame) -> DataFrame:
    """Histories with a fractional split step, and the year of the first trade that has one as `since`."""
    return _fractional(ledger, applicable).groupBy(*HISTORY).agg(F.min(F.year("ts")).alias("since"))


def _of_expected(ledger: DataFrame, expectations: DataFrame) -> DataFrame:
    """The trades of instruments that splits are expected for."""
    return ledger.join(dimension(expectations.select(F.col("isin").alias("instrument_id"))), "instrument_id", "left_semi")


def split_coverage_check(ledger: DataFrame, applicable: DataFrame, expectations: DataFrame) -> DataFrame:
    """Histories starting before an expected split date with too few splits on file."""
    firsts = _of_expected(ledger, expectations).groupBy(*HISTORY).agg(F.min("ts").alias("first_ts"))
    e = dimension(expectations.select(F.col("isin").alias("instrument_id"), "history_before", "min_splits"))
    checked = firsts.join(e, "instrument_id").filter(F.to_date("first_ts") < F.col("history_before"))
    counts = applicable.groupBy(*HISTORY).agg(F.count(F.lit(1)).cast("int").alias("applied"))
    return (
        checked.join(counts, list(HISTORY), "left")
        .withColumn("applied", F.coalesce("applied", F.lit(0)))
        .filter(F.col("applied") < F.col("min_splits"))
        .select(*HISTORY, "first_ts", "applied", "min_splits")
    )


def split_issues(ledger: DataFrame, applicable: DataFrame, expectations: DataFrame, source: str, ref: str) -> DataFrame:
    frac = _fractional(ledger, applicable)
    cover = split_coverage_check(ledger, applicable, expectations).join(
        _of_expected(ledger, expectations).groupBy(*HISTORY).agg(F.min(ref).alias(ref)), list(HISTORY)
    )
    return issue_rows(frac, source, ref, "fractional_split", "error", "account_id", "instrument_id").unionByName(
        issue_rows(cover, source, ref, "split_coverage", "error", "account_id", "instrument_id")
    )


SPLIT_KEY = ("isin", "symbol", "report_date")


def compare_splits(table: DataFrame, reported: DataFrame) -> DataFrame:
    """Splits of the split table and of statements side by side, one row per isin, symbol and date.

    table: the split list. reported: rows of `statements.split_ratios`; those without a report
    date are left out. status is 'conflict' when the rows of a key differ in their ratio, else
    'known' when the table has it, else 'new'. The values are those of the table's first row,
    or of the first statement line.
    """
    none = F.lit(None).cast("bigint")
    values = ("numerator", "denominator", "currency", "description")
    both = table.select(
        *SPLIT_KEY, *values, none.alias("file_id"), F.struct(F.lit(0).alias("from"), F.col("split_id").alias("a"), F.lit(0).alias("b")).alias("order")
    ).unionByName(reported.filter(F.col("report_date").isNotNull()).select(
        *SPLIT_KEY, *values, "file_id", F.struct(F.lit(1).alias("from"), F.col("file_id").alias("a"), F.col("line_no").alias("b")).alias("order")
    ))
    ratio = F.struct("numerator", "denominator")
    found = both.groupBy(*SPLIT_KEY).agg(
        F.min_by(F.struct(*values), "order").alias("first"), (F.min(ratio) != F.max(ratio)).alias("differ"),
        F.min("order.from").alias("from"), F.count_distinct("file_id").alias("statement_files"),
    )
    status = F.when(F.col("differ"), F.lit("conflict")).when(F.col("from") == 0, F.lit("known")).otherwise(F.lit("new"))
    return found.select(*SPLIT_KEY, "first.*", status.alias("status"), "statement_files")


def with_new_splits(table: DataFrame, compared: DataFrame) -> DataFrame:
    """The split list with the new splits of `compare_splits`; their ids are hashes of their keys."""
    new = compared.filter(F.col("status") == "new").withColumn("split_id", F.abs(F.xxhash64(*SPLIT_KEY)))
    return table.unionByName(new.select(*[c for c in table.columns if c in new.columns]), allowMissingColumns=True)
