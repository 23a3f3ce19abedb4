"""Jobs that share one replay between scenarios, against plain runs of each scenario by itself."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from lotwise import HISTORY
from lotwise.operators import ledger as ledger_ops
from lotwise.operators import reports
from lotwise.plans import jobs
from lotwise.plans.gains import ALL_YEARS, GainsOptions
from lotwise.sources import degiro


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_base_scenario_is_the_all_years_summary(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.rule_scenarios(spark, folder)
    assert {r.scenario for r in got.select("scenario").distinct().collect()} == {"base", "hold_1825", "price_only", "no_transfers"}
    summary = reports.tax_summary(jobs.all_years_gains(spark, folder).where("tax_year = 2024"))
    columns = [c for c in got.columns if c != "scenario"]
    assert _rows(got.where("scenario = 'base'").select(columns)) == _rows(summary.select(columns))


def test_amended_returns_compare_ledgers_merged_at_filing_and_now(spark, data_dir):
    tables = jobs.Tables(spark, os.path.join(data_dir, "sf0.001"))

    def profits(rows, year):
        ledger = degiro.normalize_degiro(rows, tables.skip_rules)
        kept = ledger_ops.merge_exports(ledger, rows.select("file_id", "exported_at")).select("row_id")
        ledger = degiro.with_seq(ledger.drop("seq").join(kept, "row_id", "left_semi"), HISTORY, degiro.LEDGER_ORDER)
        found = reports.tax_summary(jobs.all_years_results(tables, ledger)).where(F.col("tax_year") == year)
        return {r.account_id: r.profit_after_fees for r in found.collect()}

    year = 2021
    filed = profits(tables.deg_rows.where("exported_at < timestamp_ntz'2022-04-01 00:00:00'"), year)
    current = profits(tables.deg_rows, year)
    expected = {a: (filed.get(a), current.get(a)) for a in filed.keys() | current.keys() if filed.get(a) != current.get(a)}
    got = jobs.amended_returns(spark, tables.base).where(F.col("tax_year") == year).collect()
    assert {r.account_id: (r.filed, r.current) for r in got} == expected
    assert all(r.difference == (r.current or 0) - (r.filed or 0) for r in got)


def test_compared_results_equal_a_run_of_each_strategy(spark, data_dir):
    folder, year = os.path.join(data_dir, "sf0.001"), 2025
    compared = jobs.strategy_comparison(spark, folder, year).cache()
    tables = jobs.Tables(spark, folder)
    accounts = tables.deg_rows.select("account_id").distinct()
    profits = set()
    for strategy in ("fifo", "max_cost"):
        schedule = accounts.select("account_id", F.lit(year).alias("year"), F.lit(strategy).alias("strategy"))
        alone = jobs._degiro_run(tables, GainsOptions(tax_year=year), schedule).results().drop("scenario")
        own = _rows(compared.where(F.col("strategy") == strategy).select(alone.columns))
        assert own == _rows(alone)
        profits.add(str(own))
    assert len(profits) == 2


def test_least_taxed_strategy_of_an_account(spark):
    """A: lifo has 70 - 5 after fees, as its failed instrument doesn't count. B: nothing but errors."""
    rows = [
        ("A", "fifo", "OK", 100, 10), ("A", "lifo", "OK", 70, 5), ("A", "lifo", "ERROR", -500, 0), ("A", "max_cost", "OK", 66, 1),
        ("A", "min_cost", "OK", 200, 0), ("A", "micol", "OK", 200, 0), ("B", "lifo", "ERROR", 0, 0),
    ]
    frame = spark.createDataFrame(rows, "account_id string, strategy string, status string, profit int, fees int").withColumn("tax_year", F.lit(2024))
    best = _rows(jobs.least_taxed(frame))
    assert best == [("A", 2024, "lifo", 65, 90), ("B", 2024, "fifo", 0, 0)]


def test_only_returns_that_lacked_trades_are_replayed_apart(spark):
    rows = [
        ("A", "I1", datetime(2020, 5, 1), datetime(2020, 6, 1)), ("A", "I1", datetime(2021, 5, 1), datetime(2021, 6, 1)),
        # Bought in 2020 but exported after the returns of 2020 and 2021 were filed.
        ("A", "I2", datetime(2020, 5, 1), datetime(2022, 6, 1)), ("A", "I2", datetime(2021, 5, 1), datetime(2021, 6, 1)),
    ]
    merged = spark.createDataFrame(rows, "account_id string, instrument_id string, ts timestamp_ntz, exported_at timestamp_ntz")
    got = jobs.filed_versions(merged).orderBy("instrument_id", "ts").collect()
    assert [r.missed for r in got] == [[], [], [2020, 2021], [2020, 2021]]
    assert [r.versions for r in got] == [[jobs.CURRENT], [jobs.CURRENT], [jobs.CURRENT], [jobs.CURRENT, 2021]]
