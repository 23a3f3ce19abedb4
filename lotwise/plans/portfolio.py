"""Jobs for the owner of the accounts: what they hold, what selling would cost, and what to file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import HISTORY
from lotwise.functions import dimension
from lotwise.operators import ledger as ledger_ops
from lotwise.operators import portfolio, reports
from lotwise.plans.gains import ALL_YEARS, GainsOptions
from lotwise.plans.jobs import Tables, adjusted_ledger, all_years_run, held_lots, statement_options
from lotwise.session import materialize, output_dir
from lotwise.sources import degiro, dividends, statements


def portfolio_history(spark: SparkSession, base: str) -> DataFrame:
    """Month by month, what each account's holdings were worth and had gained."""
    t = Tables(spark, base)
    return portfolio.portfolio_history(materialize(adjusted_ledger(t)), t.fx_yearly)


def sale_preview(spark: SparkSession, base: str, tax_year: int = 2024, planned: DataFrame | None = None) -> DataFrame:
    """The taxable profit of planned sales under each strategy.

    `planned` is as in `portfolio.preview_sales`; without it, half of every holding is sold.
    """
    t = Tables(spark, base)
    held = materialize(held_lots(t, tax_year))
    planned = portfolio.half_of_each(held) if planned is None else planned
    return portfolio.preview_sales(held, planned, t.fx_yearly, tax_year).select(
        *HISTORY, "strategy", "quantity", "exempt_quantity", "profit", "best"
    )


def _left_out(t: Tables, ledger: DataFrame) -> DataFrame:
    """Instruments that some account knows by a name that the skip rules give to transfers."""
    prefixes = dimension(t.skip_rules.select("name_prefix").distinct())
    names = ledger_ops.instrument_names(ledger).select("instrument_id", "instrument_name").distinct()
    return names.join(prefixes, F.col("instrument_name").startswith(F.col("name_prefix")), "left_semi").select("instrument_id").distinct()


def annual_return(
    spark: SparkSession, base: str, out_dir: str | None = None, tax_year: int = 2024,
    allow: list[str] | None = None, deny: list[str] | None = None,
) -> DataFrame:
    """The figures each account files for `tax_year`: stocks, options, dividends and their total.

    `allow` and `deny` are lists of instrument ids, ISINs in exports and symbols in statements. Without
    `deny`, the instruments of transfers are left out. A trade that was exported twice counts once.
    Writes the results per instrument behind the figures to `results/` under `out_dir`.
    """
    out_dir = out_dir or output_dir(spark, "annual_return")
    t = Tables(spark, base)
    # Stocks and options are read from the same statements.
    statements.parse_once(t.ibkr_lines)
    exported = materialize(t.degiro_ledger())
    if deny is None:
        denied = _left_out(t, exported)
    else:
        denied = spark.createDataFrame([(d,) for d in deny], "instrument_id string")
    denied = dimension(materialize(denied))
    chosen = lambda rows: ledger_ops.select_instruments(rows, allow).join(denied, "instrument_id", "left_anti")

    kept = ledger_ops.merge_exports(exported, t.deg_rows.select("file_id", "exported_at")).select("row_id")
    merged = degiro.with_seq(exported.join(kept, "row_id", "left_semi").drop("seq"), HISTORY, degiro.LEDGER_ORDER)
    options = {"tax_year": tax_year, "results_only": True}
    ledgers = [("stocks", merged, GainsOptions(**options))]
    ledgers += [(f"{asset}s", t.ibkr_ledger(asset), statement_options(asset, **options)) for asset in ("stock", "option")]
    figures = [
        all_years_run(t, chosen(ledger), ALL_YEARS, o).results().select(F.lit(kind).alias("kind"), *reports.RESULT_COLUMNS)
        for kind, ledger, o in ledgers
    ]
    paid = dividends.dividend_income(dividends.dividend_rows(t.ibkr_lines), t.fx_yearly).where(F.col("tax_year") == tax_year)
    zero = F.lit(0).cast(reports.AMOUNT4)
    income = F.coalesce("amount_home", zero)
    figures.append(chosen(paid.withColumnRenamed("symbol", "instrument_id")).select(
        F.lit("dividends").alias("kind"), *HISTORY, "tax_year", F.col("instrument_id").alias("instrument_name"),
        F.when(F.col("amount_home").isNull(), "ERROR").otherwise("OK").alias("status"),
        income.alias("income"), zero.alias("cost"), income.alias("profit"), zero.alias("fees"),
    ))
    results = reduce(DataFrame.unionByName, figures)
    results.write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/results")
    # Without any result the folder holds no file to read the columns from.
    return filed_figures(spark.read.schema(results.schema).parquet(f"{out_dir}/results"))


def filed_figures(results: DataFrame) -> DataFrame:
    """Account totals for each `kind` of results, and a 'total' row for each account that adds them up."""
    # The summary is made for each scenario; here these are the kinds.
    summary = reports.tax_summary(results.withColumnRenamed("kind", "scenario")).withColumnRenamed("scenario", "kind")
    amounts = ("income", "cost", "fees", "profit_after_fees", "tax")
    whole = summary.groupBy("account_id", "tax_year").agg(*(F.sum(c).alias(c) for c in (*amounts, "errors"))).withColumn("kind", F.lit("total"))
    columns = ("account_id", "tax_year", "kind", *(F.col(c).cast(reports.AMOUNT2).alias(c) for c in amounts), "errors")
    return summary.select(*columns).unionByName(whole.select(*columns))
