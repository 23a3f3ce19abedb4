"""A realised-gains run: from a trade ledger to sale gains, totals and per-instrument results.

A run is a chain of lazy DataFrames. Its one expensive step, the lot-matching replay, can
be cut from its lineage with `checkpoint`, so that a report writing several outputs
replays each history once and a lost executor does not send the work back to the scan.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import HISTORY, STRATEGIES
from lotwise.functions import dimension
from lotwise.issues import issue_rows, union_issues
from lotwise.operators import closing, matching, reports, splits, valuation
from lotwise.operators.replay import TIERS
from lotwise.operators.ledger import active_instruments, ledger_as_of, select_instruments
from lotwise.session import materialize
from lotwise.sources.config import fx_rates

ALL_YEARS = list(range(2017, 2026))


@dataclass
class GainsOptions:
    """Switches of a run.

    `oversell` is 'match' or 'discard' (see `matching.replay`). `allow` and `deny` select
    instruments by id. `results_only` is for runs that report one tax year and no issues: they
    replay only the histories with a trade in it and keep average costs only for break-even.
    `compare` gives the results of `tax_year` under each strategy, as scenarios that share the
    replay of earlier years; it goes without break-even. Matches held more than `holding_days` are exempt. `tiers` are the price tiers of the
    cost-aware strategies, in the form of `replay.TIERS`. With `each_year`, results of a year are
    those of a ledger that ends with it: a failure counts from the year of its trade on, and the
    years before keep their results. Otherwise it counts for every year.
    """

    tax_year: int = 2024
    strategy: str = "fifo"
    splits_on: bool = True
    break_even: bool = False
    holding_test: bool = True
    oversell: str = "match"
    split_key: str = "isin"
    scenarios: list[str] = field(default_factory=lambda: [""])
    allow: list[str] | None = None
    deny: list[str] = field(default_factory=list)
    results_only: bool = False
    compare: bool = False
    each_year: bool = False
    holding_days: int = valuation.HOLDING_DAYS
    tiers: dict[str, tuple] = field(default_factory=lambda: TIERS)


class GainsRun:
    """All intermediate tables of one run over a ledger keyed by (account_id, instrument_id).

    `schedule` has (account_id, year, strategy) and, when the run has several scenarios, a
    `scenario` column; the ledger is then replayed once per scenario. Every table is built
    on first use; the ones read several times are written once to the shared folder.

    `carried` lets histories go on from an earlier run: rows of `closing.carried_lots` with the lots
    and shorts that a history starts from. `resumed` names those histories and the `from_year`
    of the first trades to replay; failures are still looked for in the whole ledger.
    """

    def __init__(
        self,
        ledger: DataFrame,
        split_table: DataFrame,
        expectations: DataFrame,
        schedule: DataFrame,
        rates: DataFrame,
        options: GainsOptions | None = None,
        ref: str = "row_id",
        source: str = "deg",
        carried: DataFrame | None = None,
        resumed: DataFrame | None = None,
    ):
        self.options = options or GainsOptions()
        if self.options.compare:
            self.options = replace(self.options, scenarios=list(STRATEGIES))
        self._raw_ledger = ledger
        self.split_table = split_table
        self.expectations = expectations
        self._raw_schedule = schedule
        self.rates = rates
        self.ref = ref
        self.source = source
        self.carried = carried
        self.resumed = resumed

    @cached_property
    def ledger(self) -> DataFrame:
        o = self.options
        whole = materialize(select_instruments(self._raw_ledger, o.allow, o.deny))
        if not o.results_only:
            return whole
        active = dimension(materialize(active_instruments(whole, o.tax_year).select(*HISTORY)))
        return whole.join(active, list(HISTORY), "left_semi")

    @cached_property
    def schedule(self) -> DataFrame:
        # Small (accounts x years) but derived from scans of the raw tables; written once
        # so the strategy joins read it, and broadcast it after a size check, cheaply.
        return materialize(self._raw_schedule)

    @cached_property
    def applicable(self) -> DataFrame | None:
        if not self.options.splits_on:
            return None
        return materialize(splits.applicable_splits(self.ledger, self.split_table, self.options.split_key))

    def _counting(self, failed: DataFrame) -> DataFrame:
        """`failed` with the first year that the failures count for as `since`."""
        return failed if self.options.each_year else failed.withColumn("since", F.lit(0))

    @cached_property
    def fractional_failed(self) -> DataFrame:
        """Histories with a fractional split step (left out of the restated ledger from `since` on)."""
        return materialize(self._counting(splits.split_failures(self.ledger, self.applicable)))

    @cached_property
    def adjusted(self) -> DataFrame:
        if not self.options.splits_on:
            return self.ledger.withColumn("split_ratio", F.lit(1).cast("decimal(38,18)"))
        return splits.split_adjust(self.ledger, self.applicable, self.fractional_failed)

    @cached_property
    def split_failed(self) -> DataFrame:
        if not self.options.splits_on:
            return self.ledger.select(*HISTORY, F.lit(0).alias("since")).limit(0)
        return self.fractional_failed.unionByName(
            splits.split_coverage_check(self.ledger, self.applicable, self.expectations).select(*HISTORY, F.lit(0).alias("since"))
        )

    @property
    def _replay_scenarios(self) -> list[str]:
        """Scenarios that the ledger is replayed for; compared strategies fork within one."""
        return [""] if self.options.compare else self.options.scenarios

    @cached_property
    def resolved(self) -> DataFrame:
        """The restated ledger with each sale's strategy, per scenario (computed, not written)."""
        return self._resolved(self.adjusted)

    def _resolved(self, staged: DataFrame) -> DataFrame:
        scenarios = self._replay_scenarios
        if scenarios != [""] or "scenario" in self.schedule.columns:
            staged = staged.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))
        resolved = matching.resolve_strategy(staged, self.schedule)
        if "scenario" not in resolved.columns:
            resolved = resolved.withColumn("scenario", F.lit(""))
        return resolved

    @cached_property
    def strategy_failed(self) -> DataFrame:
        """(scenario, history) pairs whose strategy fails from year `since` on; a small written table."""
        return materialize(self._counting(matching.failing_histories(self.ledger, self.schedule, self._replay_scenarios)))

    @cached_property
    def prepared(self) -> DataFrame:
        """What is replayed: trades with their strategies, after lots and shorts carried over."""
        rows = self.resolved
        if self.resumed is not None:
            rows = rows.join(dimension(self.resumed), list(HISTORY), "left").where(F.col("from_year").isNull() | (F.year("ts") >= F.col("from_year")))
            carried = self.carried.withColumns({"scenario": F.lit(""), "opening": F.lit(True)})
            rows = rows.withColumn("opening", F.lit(False)).unionByName(carried, allowMissingColumns=True)
        rows = rows.join(dimension(self.strategy_failed), ["scenario", *HISTORY], "left")
        if self.options.each_year:
            rows = rows.where(F.col("since").isNull() | (F.year("ts") < F.col("since")))
        # Histories that fail as a whole ride through the replay held: unmatched, all open.
        return rows.withColumn("hold", F.col("since").isNotNull() & F.lit(not self.options.each_year)).drop("since")

    @cached_property
    def replayed(self) -> DataFrame:
        o = self.options
        return materialize(matching.replay(
            self.prepared, oversell=o.oversell, average=o.break_even, divisions=not (o.results_only or o.compare), tiers=o.tiers,
            compare_year=o.tax_year if o.compare else None,
        ))

    def checkpoint(self) -> "GainsRun":
        """Build the replay now (it is written to the shared folder when built)."""
        _ = self.replayed
        return self

    @cached_property
    def valued(self) -> DataFrame:
        o = self.options
        return valuation.value_matches(self.replayed, self.rates, o.holding_test, o.break_even, o.holding_days)

    def revalued(self, holding_days: int) -> "GainsRun":
        """This run under another holding period; both share one replay."""
        other = copy(self.checkpoint())
        other.options = replace(self.options, holding_days=holding_days)
        for name in ("valued", "sales"):
            other.__dict__.pop(name, None)
        return other

    def compared_in(self, tax_year: int, schedule: DataFrame) -> "GainsRun":
        """The comparison of strategies for `tax_year` after a new schedule for the years before it.

        For runs with `compare` whose schedules cover the same years, and so fail the same
        histories. Only histories with a trade in `tax_year` are replayed.
        """
        other = copy(self)
        _ = self.errors
        for name in ("schedule", "resolved", "prepared", "replayed", "valued", "sales"):
            other.__dict__.pop(name, None)
        other.options = replace(self.options, tax_year=tax_year)
        other._raw_schedule = schedule
        active = dimension(materialize(active_instruments(self.ledger, tax_year).select(*HISTORY)))
        other.ledger = self.ledger.join(active, list(HISTORY), "left_semi")
        other.adjusted = self.adjusted.join(active, list(HISTORY), "left_semi")
        if self.options.each_year:
            other.adjusted = ledger_as_of(other.adjusted, tax_year)
        return other

    @cached_property
    def sales(self) -> DataFrame:
        return materialize(valuation.sale_gains(self.valued, self.options.holding_test))

    def closings(self, years: list[int]) -> DataFrame:
        """The lots and shorts open at the end of each of `years` (see `closing.year_end_lots`).

        A history has none from the year on that its strategy or a fractional split fails in.
        """
        failed = self.strategy_failed.select(*HISTORY, "since")
        if self.options.splits_on:
            failed = failed.unionByName(self.fractional_failed)
        failed = failed.groupBy(*HISTORY).agg(F.min("since").alias("since"))
        rows = closing.year_end_lots(self.prepared, self.replayed, years).join(dimension(failed), list(HISTORY), "left")
        return rows.where(F.col("since").isNull() | (F.col("year") < F.col("since"))).drop("since")

    # --- failures ---------------------------------------------------------------------------
    def unsupported_currency(self) -> DataFrame:
        known = dimension(fx_rates(self.rates).select(F.col("currency").alias("known")).distinct())
        rows = self.ledger.join(known, self.ledger["currency"] == known["known"], "left_anti")
        return self._counting(rows.groupBy(*HISTORY).agg(F.min(F.year("ts")).alias("since")))

    @cached_property
    def errors(self) -> DataFrame:
        return materialize(self._history_errors())

    def history_errors(self) -> DataFrame:
        """(scenario, history) pairs whose results are ERROR from year `since` on."""
        return self.errors

    def _history_errors(self) -> DataFrame:
        scen = F.explode(F.array(*[F.lit(s) for s in self.options.scenarios])).alias("scenario")
        per_history = self.split_failed.unionByName(self.unsupported_currency())
        own = scen if self.options.compare else "scenario"
        parts = [per_history.select(scen, *HISTORY, "since"), self.strategy_failed.select(own, *HISTORY, "since")]
        if self.options.break_even:
            failed = matching.bep_failures(self.replayed).select("scenario", *HISTORY, F.year("ts").alias("since"))
            parts.append(self._counting(failed))
        return reduce(DataFrame.unionByName, parts).groupBy("scenario", *HISTORY).agg(F.min("since").alias("since"))

    def year_errors(self) -> DataFrame:
        """(scenario, history, tax_year) whose sales closing in that year need a missing rate."""
        missing = self.sales.filter(F.col("rate_missing")).select("scenario", *HISTORY, "tax_year")
        if self.options.each_year:
            # A ledger that ends with the sale's year has the sale close in it, covered later or not.
            own_year = self.valued.filter(F.col("sale_rate_missing")).select("scenario", *HISTORY, F.year("sale_ts").alias("tax_year"))
            missing = missing.unionByName(own_year)
        return missing.distinct()

    # --- results ----------------------------------------------------------------------------
    def totals(self) -> DataFrame:
        errors = self.history_errors()
        bad_years = self.year_errors().unionByName(
            errors.join(self.sales.select("scenario", *HISTORY, "tax_year").distinct(), ["scenario", *HISTORY])
            .where("tax_year >= since").select("scenario", *HISTORY, "tax_year")
        )
        return reports.instrument_totals(self.sales, bad_years)

    def results(self, years: list[int] | None = None) -> DataFrame:
        return reports.instrument_results(
            self.ledger, self.totals(), self.history_errors(), self.year_errors(), years or [self.options.tax_year], self.options.scenarios
        )

    def reported_sales(self) -> DataFrame:
        """Gains per sale of the histories whose strategies can be told; the others have no matches to report."""
        return self.sales.join(dimension(self.strategy_failed.where("since = 0")), ["scenario", *HISTORY], "left_anti")

    def issues(self) -> DataFrame:
        # Problems of single trades are few: written, they are sent to the ledger and not the other way round.
        no_rate = self.valued.filter(F.col("rate_missing")).select(*HISTORY, F.col("sale_seq").alias("seq"), F.lit("no_rate").alias("code"))
        division = matching.bep_failures(self.replayed).select(*HISTORY, "seq", F.lit("break_even_division").alias("code"))
        found = dimension(materialize(no_rate.unionByName(division)))
        # Strategies do not depend on restated quantities, and only these histories have one in error.
        misplanned = self.ledger.join(dimension(self.strategy_failed.select(*HISTORY).distinct()), list(HISTORY), "left_semi")
        if self.options.splits_on:
            misplanned = splits.without_failed(misplanned, self.fractional_failed)
        parts = [
            issue_rows(
                self.ledger.select(*HISTORY, "seq", self.ref).join(found, [*HISTORY, "seq"]),
                self.source, self.ref, F.col("code"), "error", "account_id", "instrument_id",
            ),
            matching.strategy_issues(self._resolved(misplanned), self.ref).withColumn("source", F.lit(self.source)),
        ]
        if self.applicable is not None:
            parts.append(splits.split_issues(self.ledger, self.applicable, self.expectations, self.source, self.ref))
        parts.append(valuation.fx_convert_issues(self.ledger, self.rates, self.source, self.ref))
        return union_issues(parts)
