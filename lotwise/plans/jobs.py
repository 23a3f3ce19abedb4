"""Jobs over a data folder: each takes a session and the folder holding the tables.

Every job reads the raw tables it needs, builds its result lazily and returns it as a
DataFrame; writing jobs also take an output folder. The tables of a folder are parquet
files named after the table (`deg_rows.parquet`, `ibkr_lines.parquet`, ...).
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise import HISTORY, STRATEGIES
from lotwise.functions import dimension
from lotwise.issues import ISSUE_COLUMNS, union_issues
from lotwise.operators import ledger as ledger_ops
from lotwise.operators import closing, intervals, matching, reports, splits, valuation
from lotwise.operators.replay import TIERS
from lotwise.plans import exports
from lotwise.plans.gains import ALL_YEARS, GainsOptions, GainsRun
from lotwise.session import configure, ensure_checkpoint_dir, materialize, output_dir, read_table
from lotwise.sources import config, degiro, dividends, files, statements, strict


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = configure(spark)
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        # One frame per table, so the steps of a job share it (and what is derived from it).
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    # --- ledgers --------------------------------------------------------------------------
    def degiro_ledger(self) -> DataFrame:
        return degiro.normalize_degiro(self.deg_rows, self.skip_rules)

    def ibkr_ledger(self, asset: str) -> DataFrame:
        return statements.normalize_ibkr(self.ibkr_lines).filter(F.col("asset") == asset).drop("asset")

    def accounts(self) -> DataFrame:
        return self.deg_rows.select("account_id").unionByName(self.ibkr_lines.select("account_id")).distinct()

    def schedule(self, tax_year: int = 2024, strategy: str = "fifo", accounts: DataFrame | None = None) -> DataFrame:
        """Schedules of `accounts` (a frame with account_id; default: every account of both brokers)."""
        accounts = self.accounts() if accounts is None else accounts
        return config.scan_strategies(self.strategy_files, accounts, tax_year, strategy)

    def splits(self) -> DataFrame:
        return config.scan_splits(self.split_list)


def _degiro_run(
    t: Tables, options: GainsOptions | None = None, schedule: DataFrame | None = None, ledger: DataFrame | None = None
) -> GainsRun:
    o = options or GainsOptions()
    sched = schedule if schedule is not None else t.schedule(o.tax_year, o.strategy, t.deg_rows.select("account_id"))
    ledger = t.degiro_ledger() if ledger is None else ledger
    return GainsRun(ledger, t.splits(), t.split_expectations, sched, t.fx_yearly, o)


def _ibkr_run(t: Tables, asset: str, options: GainsOptions | None = None) -> GainsRun:
    o = options or GainsOptions(split_key="symbol")
    o.split_key = "symbol"
    ledger = t.ibkr_ledger(asset)
    return GainsRun(
        ledger, t.splits(), t.split_expectations, t.schedule(o.tax_year, o.strategy, t.ibkr_lines.select("account_id")), t.fx_yearly, o,
        ref="line_id", source="ibkr",
    )


def _public(results: DataFrame) -> DataFrame:
    return results.select(*reports.RESULT_COLUMNS)


# --- sources ----------------------------------------------------------------------------------

def scan_degiro(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the flat trade exports."""
    return degiro.scan_degiro(Tables(spark, base).deg_rows)


def scan_degiro_localized(spark: SparkSession, base: str) -> DataFrame:
    """Header language, row count and line range of every export file."""
    return degiro.scan_degiro_localized(Tables(spark, base).deg_rows)


def drop_non_trades(spark: SparkSession, base: str) -> DataFrame:
    """Every export row flagged as kept or dropped, with the reason."""
    return degiro.drop_non_trades(Tables(spark, base).deg_rows)


def exclude_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Kept export rows removed as transfers, with the rule that removed them."""
    t = Tables(spark, base)
    return degiro.exclude_transfers(t.deg_rows, t.skip_rules)


def normalize_degiro(spark: SparkSession, base: str) -> DataFrame:
    """The trade ledger of the exports."""
    return Tables(spark, base).degiro_ledger().select(*degiro.LEDGER_COLUMNS)


def validate_trades(spark: SparkSession, base: str) -> DataFrame:
    """Input-rule breaches of export and statement trade rows."""
    t = Tables(spark, base)
    deg = degiro.degiro_validation(t.deg_rows, t.skip_rules, t.fx_yearly)
    ibkr = statements.statement_validation(t.ibkr_lines, t.fx_yearly)
    return deg.unionByName(ibkr).select("source", "ref", "code", "severity").dropDuplicates(["source", "ref", "code"])


def statement_sections(spark: SparkSession, base: str) -> DataFrame:
    """Accepted trade rows of the statements with their bound header."""
    return statements.statement_sections(Tables(spark, base).ibkr_lines)


def scan_ibkr_stocks(spark: SparkSession, base: str) -> DataFrame:
    """Typed stock order rows of the statements."""
    return statements.scan_ibkr_stocks(Tables(spark, base).ibkr_lines)


def scan_ibkr_options(spark: SparkSession, base: str) -> DataFrame:
    """Typed option order rows of the statements."""
    return statements.scan_ibkr_options(Tables(spark, base).ibkr_lines)


def normalize_ibkr(spark: SparkSession, base: str) -> DataFrame:
    """The trade ledger of the statements, stocks and options."""
    return statements.normalize_ibkr(Tables(spark, base).ibkr_lines).drop("line_id")


def union_statements(spark: SparkSession, base: str) -> DataFrame:
    """Both brokers' ledgers in one trades table, duplicates kept, `seq` recomputed."""
    t = Tables(spark, base)
    deg = t.degiro_ledger().select(
        *[c for c in degiro.LEDGER_COLUMNS if c not in ("seq", "row_id")],
        F.lit("deg").alias("broker"),
        F.col("row_id").alias("_o1"),
        F.lit(0).cast("bigint").alias("_o2"),
    )
    ib = statements.normalize_ibkr(t.ibkr_lines).select(
        *[c for c in degiro.LEDGER_COLUMNS if c not in ("seq", "row_id")],
        F.concat(F.lit("ibkr_"), F.col("asset")).alias("broker"),
        F.col("file_id").alias("_o1"),
        F.col("line_no").cast("bigint").alias("_o2"),
    )
    both = deg.unionByName(ib)
    ordered = degiro.with_seq(both, HISTORY, ("ts", "broker", "_o1", "_o2"))
    return ordered.select(
        "account_id", "instrument_id", "seq", "broker", "instrument_name", "ts", "quantity", "price",
        "currency", "fee", "fee_currency", "multiplier",
    )


def scan_corporate_actions(spark: SparkSession, base: str) -> DataFrame:
    """Stock corporate action rows of the statements."""
    return statements.scan_corporate_actions(Tables(spark, base).ibkr_lines).drop("line_id")


def action_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Symbol and ISIN of each corporate action, overrides applied."""
    t = Tables(spark, base)
    return statements.action_identifiers(t.ibkr_lines, t.isin_overrides).drop("line_id")


def split_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Split table rows parsed from corporate action descriptions."""
    t = Tables(spark, base)
    return statements.split_ratios(t.ibkr_lines, t.isin_overrides)


def scan_splits(spark: SparkSession, base: str) -> DataFrame:
    """The known split table."""
    return Tables(spark, base).splits()


def scan_strategies(spark: SparkSession, base: str, tax_year: int = 2024, strategy: str = "fifo") -> DataFrame:
    """Year-to-strategy schedule of every account."""
    return Tables(spark, base).schedule(tax_year, strategy)


def load_trade_exports(spark: SparkSession, files_dir: str, out_dir: str | None = None, strict_mode: bool = False) -> DataFrame:
    """Load the brokers' export files below `files_dir` (see `sources.files`) as the table `deg_rows`.

    Writes `deg_rows.parquet` and `issues/` (files with an unknown header) under `out_dir` and
    returns the table. In strict mode, files with unreadable trades raise an error naming them.
    """
    out_dir = out_dir or output_dir(spark, "load_trade_exports")
    rows, unknown = files.read_trade_exports(configure(spark), files_dir)
    if strict_mode:
        headers = unknown.select(F.col("ref").alias("file_id"), F.col("code").alias("fault"))
        every = rows.select("file_id").unionByName(headers.select("file_id"))
        strict.require_accepted(strict.judged_files("deg", every, degiro.export_faults(rows).unionByName(headers)))
    rows.write.mode("errorifexists").parquet(f"{out_dir}/deg_rows.parquet")
    unknown.write.mode("errorifexists").option("header", True).csv(f"{out_dir}/issues")
    return read_table(spark, out_dir, "deg_rows")


def load_statement_files(
    spark: SparkSession, files_dir: str, out_dir: str | None = None, overrides: DataFrame | None = None, strict_mode: bool = False
) -> DataFrame:
    """Load the statement files below `files_dir` (see `sources.files`) as the table `ibkr_lines`.

    Writes `ibkr_lines.parquet` under `out_dir` and returns it. In strict mode, files with
    unreadable sections or corporate actions raise an error naming them; `overrides` are the
    ISIN overrides that the actions are read with.
    """
    out_dir = out_dir or output_dir(spark, "load_statement_files")
    lines = files.read_statements(configure(spark), files_dir)
    if strict_mode:
        overrides = spark.createDataFrame([], "symbol string, isin string") if overrides is None else overrides
        strict.require_accepted(strict.judged_files("ibkr", lines, statements.statement_faults(lines, overrides)))
    lines.write.mode("errorifexists").parquet(f"{out_dir}/ibkr_lines.parquet")
    return read_table(spark, out_dir, "ibkr_lines")


def strict_import_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether a strict import accepts each broker file, and the faults that would stop it."""
    t = Tables(spark, base)
    deg = strict.judged_files("deg", t.deg_rows, degiro.export_faults(t.deg_rows))
    return deg.unionByName(strict.judged_files("ibkr", t.ibkr_lines, statements.statement_faults(t.ibkr_lines, t.isin_overrides)))


# --- ledger operators -------------------------------------------------------------------------

def ledger_as_of(spark: SparkSession, base: str, tax_year: int = 2024) -> DataFrame:
    """The ledger cut at the end of `tax_year`."""
    led = Tables(spark, base).degiro_ledger()
    return ledger_ops.ledger_as_of(led, tax_year).select(*HISTORY, "seq", "ts", "quantity", "price")


def select_instruments(spark: SparkSession, base: str, allow: list[str] | None = None, deny: list[str] | tuple = ()) -> DataFrame:
    """Ledger rows of allowed, not denied instruments."""
    led = Tables(spark, base).degiro_ledger()
    return ledger_ops.select_instruments(led, allow, deny).select(*HISTORY, "seq")


# Prefixes looked up by default: every capital letter, so each account reports the first
# instrument of its exports under each initial.
DEFAULT_PREFIXES = [chr(c) for c in range(ord("A"), ord("Z") + 1)]


def instrument_by_prefix(spark: SparkSession, base: str, prefixes: list[str] | None = None) -> DataFrame:
    """Instrument of the first export row whose name starts with each prefix, per account."""
    led = Tables(spark, base).degiro_ledger()
    return ledger_ops.instrument_by_prefix(led, prefixes or DEFAULT_PREFIXES)


def active_instruments(spark: SparkSession, base: str, tax_year: int = 2024) -> DataFrame:
    """Histories with a trade in `tax_year`."""
    return ledger_ops.active_instruments(Tables(spark, base).degiro_ledger(), tax_year)


def instrument_names(spark: SparkSession, base: str) -> DataFrame:
    """Display name per history and the number of names seen."""
    return ledger_ops.instrument_names(Tables(spark, base).degiro_ledger())


def net_position(spark: SparkSession, base: str, prefix: str = "GARLUM") -> DataFrame:
    """Net signed share count per account for names starting with `prefix`."""
    return ledger_ops.net_position(Tables(spark, base).degiro_ledger(), prefix)


def ledger_merge_exports(spark: SparkSession, base: str) -> DataFrame:
    """One ledger from overlapping re-exports, a repeated trade counted once per copy."""
    t = Tables(spark, base)
    return ledger_ops.merge_exports(t.degiro_ledger(), t.deg_rows.select("file_id", "exported_at"))


# --- splits -----------------------------------------------------------------------------------

def applicable_splits(spark: SparkSession, base: str) -> DataFrame:
    """Splits after each history's first trade, one per date, in date order."""
    t = Tables(spark, base)
    return splits.applicable_splits(t.degiro_ledger(), t.splits())


def split_adjust(spark: SparkSession, base: str) -> DataFrame:
    """Trades restated for later splits."""
    t = Tables(spark, base)
    led = t.degiro_ledger()
    return splits.split_adjust(led, splits.applicable_splits(led, t.splits())).select(
        *HISTORY, "seq", "quantity", "price", "split_ratio"
    )


def fractional_split_check(spark: SparkSession, base: str) -> DataFrame:
    """Trades a split step would leave with a fraction of a share."""
    t = Tables(spark, base)
    led = t.degiro_ledger()
    return splits.fractional_split_check(led, splits.applicable_splits(led, t.splits()))


def split_coverage_check(spark: SparkSession, base: str) -> DataFrame:
    """Histories with fewer splits on file than expected."""
    t = Tables(spark, base)
    led = t.degiro_ledger()
    return splits.split_coverage_check(led, splits.applicable_splits(led, t.splits()), t.split_expectations)


# --- valuation and matching -------------------------------------------------------------------

def fx_convert(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger row's price and fee at its year's rate."""
    t = Tables(spark, base)
    return valuation.fx_convert(t.degiro_ledger(), t.fx_yearly).select(
        *HISTORY, "seq", "price_rate", "fee_rate", "price_home", "fee_home"
    )


def resolve_strategy(spark: SparkSession, base: str, tax_year: int = 2024, strategy: str = "fifo") -> DataFrame:
    """Each sale's lot-matching strategy from its account's schedule."""
    t = Tables(spark, base)
    r = matching.resolve_strategy(t.degiro_ledger(), t.schedule(tax_year, strategy))
    return r.filter(F.col("quantity") < 0).select(
        *HISTORY, "seq", "strategy", "is_default", F.col("strategy_error").alias("error")
    )


def adjusted_ledger(t: Tables) -> DataFrame:
    led = t.degiro_ledger()
    return splits.split_adjust(led, splits.applicable_splits(led, t.splits()))


def match_with(spark: SparkSession, base: str, strategy: str) -> DataFrame:
    """Matches of every history replayed with one strategy for all sales."""
    t = Tables(spark, base)
    replayed = matching.replay(matching.with_constant_strategy(adjusted_ledger(t), strategy))
    return matching.matches(replayed)


def match_fifo(spark: SparkSession, base: str) -> DataFrame:
    """Sales matched to the oldest open lots.

    Shares are paired by their place in line; only histories with a buy and a sale at the same
    instant are replayed.
    """
    ledger = materialize(adjusted_ledger(Tables(spark, base)))
    instant = dimension(materialize(intervals.same_instant_histories(ledger)))
    replayed = matching.replay(matching.with_constant_strategy(ledger.join(instant, list(HISTORY), "left_semi"), "fifo"), average=False)
    in_line = intervals.fifo_matches(ledger.join(instant, list(HISTORY), "left_anti"))
    return in_line.unionByName(matching.matches(replayed))


def match_lifo(spark: SparkSession, base: str) -> DataFrame:
    """Sales matched to the newest eligible lots."""
    return match_with(spark, base, "lifo")


def match_max_cost(spark: SparkSession, base: str) -> DataFrame:
    """Sales matched LIFO, preferring an older lot that is dearer by enough."""
    return match_with(spark, base, "max_cost")


def match_min_cost(spark: SparkSession, base: str) -> DataFrame:
    """Sales matched LIFO, preferring an older lot that is cheaper by enough."""
    return match_with(spark, base, "min_cost")


def match_micol(spark: SparkSession, base: str) -> DataFrame:
    """Sales matched LIFO, preferring a much cheaper older lot."""
    return match_with(spark, base, "micol")


def match_scheduled(spark: SparkSession, base: str, tax_year: int = 2024) -> DataFrame:
    """Matches with each sale's own scheduled strategy over one inventory."""
    run = _degiro_run(Tables(spark, base), GainsOptions(tax_year=tax_year))
    return matching.matches(run.replayed, with_strategy=True)


def match_short_covers(spark: SparkSession, base: str) -> DataFrame:
    """Short covers of the scheduled replay."""
    return matching.short_covers(_degiro_run(Tables(spark, base)).replayed)


def open_lots(spark: SparkSession, base: str) -> DataFrame:
    """Quantity still open per ledger row after the scheduled replay."""
    return matching.open_lots(_degiro_run(Tables(spark, base)).replayed)


def break_even_price(spark: SparkSession, base: str) -> DataFrame:
    """Moving average cost per ledger row."""
    t = Tables(spark, base)
    replayed = matching.replay(matching.with_constant_strategy(adjusted_ledger(t), "fifo"), want_bep=True)
    return matching.break_even_prices(replayed)


def buy_fee_attribution(spark: SparkSession, base: str) -> DataFrame:
    """The match that carries each buy's fee."""
    return matching.buy_fee_attribution(_degiro_run(Tables(spark, base)).replayed)


def match_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Home-currency income, cost and buy fee per match."""
    return valuation.match_valuation(_degiro_run(Tables(spark, base)).valued)


def break_even_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Matches valued with cost at the sale's moving average cost."""
    t = Tables(spark, base)
    run = _degiro_run(t, GainsOptions(break_even=True))
    failed = matching.bep_failures(run.replayed).select("scenario", *HISTORY)
    valued = run.valued.join(failed, ["scenario", *HISTORY], "left_anti")
    return valuation.match_valuation(valued)


def holding_period_test(spark: SparkSession, base: str, enabled: bool = True) -> DataFrame:
    """Held days and exemption of every match."""
    return valuation.holding_period(_degiro_run(Tables(spark, base), GainsOptions(holding_test=enabled)).valued)


def tax_year_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Tax year and close time of every match."""
    return valuation.tax_year_attribution(_degiro_run(Tables(spark, base)).valued)


def sale_gains(spark: SparkSession, base: str) -> DataFrame:
    """Income, cost, profit and fees per sale and tax year."""
    return _degiro_run(Tables(spark, base)).reported_sales().select(
        *HISTORY, "sale_seq", F.col("tax_year").cast("int").alias("tax_year"), "close_ts",
        "income", "cost", "profit", "fees", "exempt_quantity",
    )


def instrument_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rounded income, cost, profit and fees per instrument and tax year."""
    return _degiro_run(Tables(spark, base)).totals().select(
        *HISTORY, F.col("tax_year").cast("int").alias("tax_year"), "income", "cost", "profit", "fees"
    )


def exempt_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Shares left untaxed by the holding-period exemption per instrument and year."""
    return reports.exempt_quantity(_degiro_run(Tables(spark, base)).reported_sales()).select(
        *HISTORY, F.col("tax_year").cast("int").alias("tax_year"), "exempt_quantity"
    )


def instrument_results(
    spark: SparkSession, base: str, tax_year: int = 2024, allow: list[str] | None = None, deny: list[str] | tuple = ()
) -> DataFrame:
    """Per-instrument report for one tax year, of the instruments on `allow` (all when None) and not on `deny`."""
    options = GainsOptions(tax_year=tax_year, results_only=True, allow=allow, deny=list(deny))
    return _public(_degiro_run(Tables(spark, base), options).results())


def tax_summary(
    spark: SparkSession, base: str, tax_year: int = 2024, allow: list[str] | None = None, deny: list[str] | tuple = ()
) -> DataFrame:
    """Account totals, profit after fees, errors and tax estimate for one tax year."""
    return reports.tax_summary(instrument_results(spark, base, tax_year, allow, deny))


def pairing_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit trail linking every sale to the lots it used."""
    run = _degiro_run(Tables(spark, base))
    return reports.pairing_audit(run.adjusted, run.valued)


def year_end_positions(spark: SparkSession, base: str) -> DataFrame:
    """Open long and short quantity per history at the end of each year."""
    run = _degiro_run(Tables(spark, base))
    return ledger_ops.year_end_positions(run.adjusted, run.replayed)


# --- variants of the report -------------------------------------------------------------------

def oversell_discard_results(spark: SparkSession, base: str, tax_year: int = 2024) -> DataFrame:
    """Results where an oversold sale loses its lots and goes short as a whole."""
    return _public(_degiro_run(Tables(spark, base), GainsOptions(tax_year=tax_year, oversell="discard", results_only=True)).results())


def break_even_results(spark: SparkSession, base: str, tax_year: int = 2024) -> DataFrame:
    """Results with cost at the moving average price."""
    t = Tables(spark, base)
    return _public(_degiro_run(t, GainsOptions(tax_year=tax_year, break_even=True, results_only=True)).results())


def strategy_comparison(spark: SparkSession, base: str, tax_year: int = 2024) -> DataFrame:
    """Per instrument, the results each strategy would give in `tax_year`, earlier years FIFO."""
    t = Tables(spark, base)
    # Years before the first of a schedule use FIFO.
    schedule = t.deg_rows.select("account_id").distinct().select("account_id", F.lit(tax_year).alias("year"), F.lit("fifo").alias("strategy"))
    run = _degiro_run(t, GainsOptions(tax_year=tax_year, compare=True, results_only=True), schedule)
    return run.results().select(*reports.RESULT_COLUMNS, F.col("scenario").alias("strategy"))


def min_tax_strategy(spark: SparkSession, base: str, tax_year: int = 2024) -> DataFrame:
    """Per account and year, the strategy with the lowest profit after fees."""
    return least_taxed(materialize(strategy_comparison(spark, base, tax_year)))


def least_taxed(comparison: DataFrame) -> DataFrame:
    """The best strategy of each account and year in the rows of `strategy_comparison`, and FIFO's profit after fees.

    Instruments with an error count as zero; ties go by the order of STRATEGIES.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in STRATEGIES]), F.col("strategy"))
    per = comparison.filter(F.col("status") == "OK").groupBy("account_id", "tax_year", "strategy").agg(
        F.bround(F.sum(F.col("profit").cast("decimal(30,4)") - F.col("fees").cast("decimal(30,4)")), 2)
        .cast("decimal(38,2)").alias("value")
    )
    every = comparison.select("account_id", "tax_year").distinct().select(
        "account_id", "tax_year", F.explode(F.array(*[F.lit(s) for s in STRATEGIES])).alias("strategy")
    )
    per = every.join(per, ["account_id", "tax_year", "strategy"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0).cast("decimal(38,2)"))
    ).withColumn("rank", rank)
    return per.groupBy("account_id", "tax_year").agg(
        F.min_by(F.struct("strategy", "value"), F.struct("value", "rank")).alias("best"),
        F.max(F.when(F.col("strategy") == "fifo", F.col("value"))).alias("fifo_profit_after_fees"),
    ).select(
        "account_id",
        F.col("tax_year").cast("int").alias("tax_year"),
        F.col("best.strategy").alias("best"),
        F.col("best.value").alias("profit_after_fees"),
        "fifo_profit_after_fees",
    )


def all_years_gains(
    spark: SparkSession, base: str, years: list[int] | None = None, allow: list[str] | None = None, deny: list[str] | tuple = ()
) -> DataFrame:
    """Results of every account, instrument and tax year from one replay of each history.

    A year's results are those of a ledger that ends with it, so later trades never change them.
    Accounts with a schedule file use it, the others FIFO in every year.
    """
    t = Tables(spark, base)
    return all_years_results(t, t.degiro_ledger(), years, GainsOptions(allow=allow, deny=list(deny)))


def all_years_results(t: Tables, ledger: DataFrame, years: list[int] | None = None, options: GainsOptions | None = None) -> DataFrame:
    """All-years results over `ledger` (the whole ledger, or whole histories of it)."""
    years = years or ALL_YEARS
    return _public(all_years_run(t, ledger, years, options).results(years))


def all_years_run(
    t: Tables, ledger: DataFrame, years: list[int], options: GainsOptions | None = None,
    accounts: DataFrame | None = None, strategy_files: DataFrame | None = None, **carried: DataFrame,
) -> GainsRun:
    """A run that serves every year of `years`.

    `accounts` and `strategy_files` are those of `t` by default; `carried` goes to the run.
    """
    strategy_files = t.strategy_files if strategy_files is None else strategy_files
    accounts = t.accounts() if accounts is None else accounts
    files = strategy_files.select("account_id").distinct()
    with_file = config.scan_strategies(strategy_files, files)
    without = accounts.join(files, "account_id", "left_anti")
    fifo_years = without.select(
        "account_id", F.explode(F.sequence(F.lit(min(years) - 1), F.lit(max(years)))).alias("year")
    ).select("account_id", F.col("year").cast("int").alias("year"), F.lit("fifo").alias("strategy"))
    options = replace(options or GainsOptions(), each_year=True)
    return GainsRun(ledger, t.splits(), t.split_expectations, with_file.unionByName(fifo_years), t.fx_yearly, options, **carried)


def year_end_closing(spark: SparkSession, base: str, out_dir: str | None = None, tax_year: int = 2024) -> DataFrame:
    """The lots and shorts that every history carries over at the end of each year.

    Writes `closing/` by year under `out_dir`, and `totals/` with the amounts of `tax_year` as they
    follow from the closing before it and that year's trades alone.
    """
    out_dir = out_dir or output_dir(spark, "year_end_closing")
    t = Tables(spark, base)
    rows = all_years_run(t, t.degiro_ledger(), ALL_YEARS).closings(ALL_YEARS)
    rows.write.mode("errorifexists").partitionBy("year").parquet(f"{out_dir}/closing")
    closings = spark.read.parquet(f"{out_dir}/closing")
    trades = degiro.clean_trades(t.deg_rows, t.skip_rules).where(F.year("ts") == tax_year)
    totals = closed_year_totals(t, closings.where(F.col("year") == tax_year - 1), trades, tax_year)
    totals.write.mode("errorifexists").option("header", True).csv(f"{out_dir}/totals")
    return closings.select(*closing.CLOSING_COLUMNS)


def closed_year_totals(t: Tables, closings: DataFrame, trades: DataFrame, tax_year: int) -> DataFrame:
    """Totals per instrument for `tax_year`, from the closing of the year before and the year's own trades."""
    carried = materialize(closings)
    resumed = materialize(carried.groupBy(*HISTORY).agg(F.max("seq").alias("earlier")).withColumn("from_year", F.lit(tax_year)))
    # Trades are numbered on from the carried ones.
    ledger = degiro.numbered(trades).join(dimension(resumed.drop("from_year")), list(HISTORY), "left")
    ledger = ledger.withColumn("seq", F.col("seq") + F.coalesce("earlier", F.lit(0))).drop("earlier")
    resumed = resumed.drop("earlier")
    run = all_years_run(t, ledger, [tax_year], carried=closing.carried_lots(carried, resumed), resumed=resumed)
    return run.totals().where(F.col("tax_year") == tax_year).select(*HISTORY, "tax_year", "income", "cost", "profit", "fees")


def rule_scenarios(
    spark: SparkSession,
    base: str,
    tax_year: int = 2024,
    holding_days: int = 1825,
    tiers: dict[str, tuple] | None = None,
    tax_rate: str = "0.15",
    allow: list[str] | None = None,
    deny: list[str] | tuple = (),
) -> DataFrame:
    """Account totals of `tax_year` under the rules in force and under three changes to them.

    'hold_<days>' exempts matches held more than `holding_days`; 'price_only' lets any strictly
    better price win, or uses the given `tiers`; 'no_transfers' leaves out instruments named
    as in the skip rules. `allow` and `deny` select instruments by id in all of them. Two
    replays serve all four: only other tiers need one of their own.
    """
    t = Tables(spark, base)
    ledger = materialize(t.degiro_ledger())
    tiers = tiers or {name: (tier[0], *[Decimal(1)] * 3) for name, tier in TIERS.items()}
    options = GainsOptions(tax_year=tax_year, results_only=True, allow=allow, deny=list(deny))
    run = all_years_run(t, ledger, ALL_YEARS, options)
    other = all_years_run(t, ledger, ALL_YEARS, replace(options, tiers=tiers))
    results = materialize(_public(run.results()))
    prefixes = t.skip_rules.select("name_prefix").distinct()
    kept = results.join(dimension(prefixes), F.col("instrument_name").startswith(F.col("name_prefix")), "left_anti")
    scenarios = {
        "base": results,
        f"hold_{holding_days}": _public(run.revalued(holding_days).results()),
        "price_only": _public(other.results()),
        "no_transfers": kept,
    }
    named = [rows.withColumn("scenario", F.lit(name)) for name, rows in scenarios.items()]
    return reports.tax_summary(reduce(DataFrame.unionByName, named), tax_rate).select(
        "scenario", "account_id", "income", "cost", "fees", "profit", "profit_after_fees", "errors", "tax"
    )


# Version of an account's ledger that holds all trades; the others are named by their tax year.
CURRENT = 0


def filed_versions(merged: DataFrame) -> DataFrame:
    """The merged ledger with what each trade and its history have to do with the returns filed.

    `missed` are the years whose return lacked some trade of the history up to their end. Only these need a
    replay of their own: `versions` are those among them that had this trade, if they had one of
    the year itself, and the current ledger.
    """
    filing = lambda year: F.make_timestamp_ntz(F.lit(year + 1), *map(F.lit, (4, 1, 0, 0, 0)))
    filed = lambda year: F.col("exported_at") < filing(year)
    some = lambda condition: F.bool_or(condition).over(Window.partitionBy(*HISTORY))
    years = {y: (some((F.year("ts") <= y) & ~filed(y)), some((F.year("ts") == y) & filed(y))) for y in ALL_YEARS}
    replayed = [F.when(missed & traded & filed(y), F.lit(y)) for y, (missed, traded) in years.items()]
    return merged.withColumns({
        "missed": F.array_compact(F.array(*[F.when(missed, F.lit(y)) for y, (missed, _) in years.items()])),
        "versions": F.array_compact(F.array(F.lit(CURRENT), *replayed)),
    })


def amended_returns(spark: SparkSession, base: str) -> DataFrame:
    """Filed tax returns that trade files which arrived after the filing date have changed.

    The return of a year is filed on 1 April of the next, from the files exported before. Trades are
    merged once: the merged ledger of a filing is what the current one has from these files.
    Where a filing lacked trades, it is replayed beside the current ledger, as an account of its
    own; elsewhere the current results are those that were filed.
    """
    t = Tables(spark, base)
    exported = materialize(t.deg_rows.groupBy("file_id").agg(F.min("exported_at").alias("exported_at")))
    merged = degiro.with_seq(ledger_ops.merge_state(t.degiro_ledger(), exported), HISTORY, degiro.LEDGER_ORDER)
    merged = materialize(filed_versions(merged).drop("order_id", "copy"))
    missed = materialize(merged.where("seq = 1").select(*HISTORY, F.explode("missed").alias("tax_year"), F.lit(True).alias("late")))

    named = F.concat_ws(":", "version", "account_id")
    ledger = merged.withColumn("version", F.explode("versions")).withColumns({
        "account_id": named, "instrument_name": F.lit(""), "multiplier": F.lit(1),
    }).drop("version", "versions", "missed", "exported_at")
    every = F.explode(F.array(*map(F.lit, [CURRENT, *ALL_YEARS])))
    strategy_files = t.strategy_files.withColumn("version", every).withColumn("account_id", named).drop("version")
    accounts = t.accounts().withColumn("version", every).select(named.alias("account_id"))
    run = all_years_run(t, ledger, ALL_YEARS, None, accounts, strategy_files)

    results = _public(run.results(ALL_YEARS)).withColumns({
        "version": F.substring_index("account_id", ":", 1).cast("int"), "account_id": F.regexp_replace("account_id", "^[0-9]+:", ""),
    }).where((F.col("version") == CURRENT) | (F.col("version") == F.col("tax_year")))
    current = F.col("version") == CURRENT
    states = F.array(F.when(current, F.lit("current")), F.when(~current | F.col("late").isNull(), F.lit("filed")))
    results = results.join(dimension(missed), [*HISTORY, "tax_year"], "left").withColumn("scenario", F.explode(F.array_compact(states)))
    value = lambda state: F.max(F.when(F.col("scenario") == state, F.col("profit_after_fees"))).alias(state)
    compared = reports.tax_summary(results).groupBy("account_id", "tax_year").agg(value("filed"), value("current"))
    zero = F.lit(0).cast("decimal(30,2)")
    amount = lambda name: F.coalesce(F.col(name).cast("decimal(30,2)"), zero)
    return compared.filter(~F.col("filed").eqNullSafe(F.col("current"))).select(
        "account_id", "tax_year", "filed", "current", (amount("current") - amount("filed")).cast("decimal(38,2)").alias("difference")
    )


def held_lots(t: Tables, tax_year: int) -> DataFrame:
    """Lots held at the end of `tax_year` at the market prices of that time (see `valuation.held_at_market`)."""
    options = GainsOptions(tax_year=tax_year)
    schedule = t.schedule(tax_year, options.strategy, t.deg_rows.select("account_id"))
    ledger = ledger_ops.ledger_as_of(t.degiro_ledger(), tax_year)
    run = GainsRun(ledger, t.splits(), t.split_expectations, schedule, t.fx_yearly, options)
    lots = matching.open_lots(run.replayed).join(run.strategy_failed.select(*HISTORY), list(HISTORY), "left_anti")
    return valuation.held_at_market(lots, run.adjusted)


def holdings_outlook(spark: SparkSession, base: str, tax_year: int = 2024) -> DataFrame:
    """Lots held at the end of `tax_year`: when each becomes tax-free and what selling it would gain."""
    t = Tables(spark, base)
    return valuation.holdings_outlook(held_lots(t, tax_year), t.fx_yearly, tax_year)


def dividend_income(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Dividends of the statements per instrument and year; lines that can't be read go to `issues/` under `out_dir`."""
    out_dir = out_dir or output_dir(spark, "dividend_income")
    t = Tables(spark, base)
    rows = materialize(dividends.dividend_rows(t.ibkr_lines))
    dividends.dividend_issues(rows).write.mode("errorifexists").option("header", True).csv(f"{out_dir}/issues")
    return dividends.dividend_income(rows, t.fx_yearly)


def statement_options(asset: str, splits_on: bool = True, **options) -> GainsOptions:
    """Options of a run over statement trades, keyed by symbol; options are not restated for splits."""
    return GainsOptions(splits_on=splits_on and asset == "stock", split_key="symbol", **options)


# --- full reports -----------------------------------------------------------------------------

def issues_report(spark: SparkSession, base: str) -> DataFrame:
    """Every problem found while loading, validating, restating and matching."""
    t = Tables(spark, base)
    statements.parse_once(t.ibkr_lines)
    judged = materialize(degiro.judged_rows(t.deg_rows, t.skip_rules, t.fx_yearly))
    run = _degiro_run(t, ledger=degiro.judged_ledger(judged))
    parts = [
        degiro.judged_issues(judged),
        statements.statement_validation(t.ibkr_lines, t.fx_yearly),
        statements.statement_sections_issues(t.ibkr_lines),
        statements.scan_ibkr_issues(t.ibkr_lines),
        statements.normalize_ibkr_issues(t.ibkr_lines),
        statements.scan_corporate_actions_issues(t.ibkr_lines),
        statements.action_identifiers_issues(t.ibkr_lines),
        statements.split_ratios_issues(t.ibkr_lines, t.isin_overrides),
        config.scan_strategies_issues(t.strategy_files),
        ledger_ops.instrument_names_issues(run.ledger, "row_id").withColumn("source", F.lit("deg")),
        ledger_ops.instrument_by_prefix_issues(run.ledger, DEFAULT_PREFIXES),
        run.issues(),
        *(_ibkr_run(t, asset, statement_options(asset)).issues() for asset in ("stock", "option")),
    ]
    return union_issues(parts).select(*ISSUE_COLUMNS)


# --- reports that write their outputs --------------------------------------------------------

def _report(run: GainsRun, out_dir: str, asset: str, source_issues: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(run.ledger.sparkSession)
    run.checkpoint()
    # Written once: the CSV outputs, the summary and the returned frame all read it.
    results = materialize(run.results().select(*reports.RESULT_COLUMNS))
    exports.export_reports(run, results, out_dir, asset=asset)
    exports.write_side_outputs(run, results, union_issues([source_issues, run.issues()]), out_dir)
    return results


def degiro_tax_report(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    tax_year: int = 2024,
    splits_on: bool = True,
    break_even: bool = False,
    holding_test: bool = True,
    strategy: str = "fifo",
    allow: list[str] | None = None,
    deny: list[str] | tuple = (),
) -> DataFrame:
    """The tax report of the trade exports for one year: results, pairings, summary, issues.

    Writes `results/`, `pairings/` and `tax_summary/` (CSV partitioned by tax_year) and
    `issues/` under `out_dir`; returns the per-instrument results.
    """
    out_dir = out_dir or output_dir(spark, "degiro_tax_report")
    t = Tables(spark, base)
    options = GainsOptions(
        tax_year=tax_year, splits_on=splits_on, break_even=break_even, holding_test=holding_test, strategy=strategy, allow=allow, deny=list(deny)
    )
    judged = materialize(degiro.judged_rows(t.deg_rows, t.skip_rules, t.fx_yearly))
    run = _degiro_run(t, options, ledger=degiro.judged_ledger(judged))
    return _report(run, out_dir, "stock", degiro.judged_issues(judged))


def _statement_report(spark, base, out_dir, asset, tax_year, splits_on, break_even, holding_test, strategy, allow, deny):
    out_dir = out_dir or output_dir(spark, f"ibkr_{asset}_tax_report")
    t = Tables(spark, base)
    options = statement_options(
        asset, splits_on, tax_year=tax_year, break_even=break_even, holding_test=holding_test, strategy=strategy, allow=allow, deny=list(deny)
    )
    statements.parse_once(t.ibkr_lines)
    run = _ibkr_run(t, asset, options)
    source = union_issues([
        statements.statement_sections_issues(t.ibkr_lines),
        statements.scan_ibkr_issues(t.ibkr_lines),
        statements.normalize_ibkr_issues(t.ibkr_lines),
        statements.statement_validation(t.ibkr_lines, t.fx_yearly),
    ])
    return _report(run, out_dir, asset, source)


def ibkr_stock_tax_report(
    spark: SparkSession, base: str, out_dir: str | None = None, tax_year: int = 2024, splits_on: bool = True,
    break_even: bool = False, holding_test: bool = True, strategy: str = "fifo",
    allow: list[str] | None = None, deny: list[str] | tuple = (),
) -> DataFrame:
    """The tax report of the statements' stock trades, instruments keyed by symbol."""
    return _statement_report(spark, base, out_dir, "stock", tax_year, splits_on, break_even, holding_test, strategy, allow, deny)


def ibkr_option_tax_report(
    spark: SparkSession, base: str, out_dir: str | None = None, tax_year: int = 2024,
    break_even: bool = False, holding_test: bool = True, strategy: str = "fifo",
    allow: list[str] | None = None, deny: list[str] | tuple = (),
) -> DataFrame:
    """The tax report of the statements' option trades, valued with a multiplier of 100."""
    return _statement_report(spark, base, out_dir, "option", tax_year, False, break_even, holding_test, strategy, allow, deny)


def export_reports(
    spark: SparkSession, base: str, out_dir: str | None = None, tax_year: int = 2024, allow: list[str] | None = None, deny: list[str] | tuple = ()
) -> DataFrame:
    """Write the exports' results and pairings as CSV; returns rows written per kind and year."""
    out_dir = out_dir or output_dir(spark, "export_reports")
    ensure_checkpoint_dir(spark)
    run = _degiro_run(Tables(spark, base), GainsOptions(tax_year=tax_year, allow=allow, deny=list(deny))).checkpoint()
    return exports.export_reports(run, materialize(run.results().select(*reports.RESULT_COLUMNS)), out_dir)


def export_splits(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the splits found in statements in the split-table layout and read them back."""
    out_dir = out_dir or output_dir(spark, "export_splits")
    t = Tables(spark, base)
    return exports.export_splits(statements.timed_splits(t.ibkr_lines, t.isin_overrides), out_dir)


def split_table_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Splits extracted from statements, written for the split loader; problems go to issues."""
    out_dir = out_dir or output_dir(spark, "split_table_export")
    t = Tables(spark, base)
    written = exports.export_splits(statements.timed_splits(t.ibkr_lines, t.isin_overrides), out_dir)
    problems = statements.action_identifiers_issues(t.ibkr_lines).unionByName(
        statements.split_ratios_issues(t.ibkr_lines, t.isin_overrides)
    )
    problems.write.mode("errorifexists").option("header", True).csv(f"{out_dir}/issues")
    return written


def split_table_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Compare the split table with the splits that statements report, and add the new ones to it.

    Writes the refreshed `split_list.parquet` and the `conflicts/` under `out_dir`.
    """
    out_dir = out_dir or output_dir(spark, "split_table_refresh")
    t = Tables(spark, base)
    compared = materialize(splits.compare_splits(t.split_list, statements.split_ratios(t.ibkr_lines, t.isin_overrides)))
    splits.with_new_splits(t.split_list, compared).write.mode("errorifexists").parquet(f"{out_dir}/split_list.parquet")
    compared = compared.select(*splits.SPLIT_KEY, "numerator", "denominator", "status", "statement_files")
    compared.filter(F.col("status") == "conflict").write.mode("errorifexists").option("header", True).csv(f"{out_dir}/conflicts")
    return compared


def all_years_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All-years results written partitioned by tax_year, with the tax summary of every year."""
    out_dir = out_dir or output_dir(spark, "all_years_gains")
    results = materialize(all_years_gains(spark, base))
    results.write.mode("errorifexists").option("header", True).partitionBy("tax_year").csv(f"{out_dir}/results")
    summary = reports.tax_summary(results)
    summary.write.mode("errorifexists").option("header", True).partitionBy("tax_year").csv(f"{out_dir}/tax_summary")
    return results
