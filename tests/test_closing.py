"""Years reported by themselves, closed years, and histories that go on from a closing."""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise import HISTORY
from lotwise.operators import ledger as ledger_ops
from lotwise.operators import matching
from lotwise.plans import jobs
from lotwise.plans.gains import ALL_YEARS, GainsOptions, GainsRun

LEDGER = (
    "account_id string, instrument_id string, seq bigint, row_id bigint, instrument_name string, ts timestamp_ntz, "
    "quantity bigint, price decimal(18,6), currency string, fee decimal(18,6), fee_currency string, multiplier int"
)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return jobs.Tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def all_years(tables):
    return jobs.all_years_gains(tables.spark, tables.base).cache()


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("year", [2019, 2022])
def test_a_year_is_that_of_a_ledger_that_ends_with_it(tables, all_years, year):
    accounts = tables.deg_rows.select("account_id")
    # Without a schedule file an account uses FIFO anyway.
    cut = ledger_ops.ledger_as_of(tables.degiro_ledger(), year)
    run = GainsRun(cut, tables.splits(), tables.split_expectations, tables.schedule(year, "fifo", accounts), tables.fx_yearly, GainsOptions(tax_year=year))
    columns = [*HISTORY, "status", "income", "cost", "profit", "fees"]
    want = _rows(run.results().select(columns))
    assert len(want) > 50 and _rows(all_years.where(F.col("tax_year") == year).select(columns)) == want


def _made_up(spark, trades, strategies):
    """Results by instrument and year of (instrument, year, quantity, currency) trades, a month apart."""
    seqs, rows = {}, []
    for i, (instrument, year, quantity, currency) in enumerate(trades):
        seqs[instrument] = seqs.get(instrument, 0) + 1
        rows.append(("A", instrument, seqs[instrument], i, instrument, datetime(year, seqs[instrument], 1), quantity, Decimal(10 + i), currency, Decimal(0), "EUR", 1))
    rates = spark.createDataFrame([("EUR", y, Decimal(1)) for y in range(2019, 2025)] + [("CAD", 2020, Decimal(1))], "currency string, year int, rate decimal(10,4)")
    schedule = spark.createDataFrame([("A", y, s) for y, s in strategies.items()], "account_id string, year int, strategy string")
    splits = spark.createDataFrame(
        [(1, "S", "S", datetime(2024, 1, 1).date(), 1, 2)], "split_id bigint, symbol string, isin string, report_date date, numerator bigint, denominator bigint"
    )
    none = spark.createDataFrame([], "isin string, history_before date, min_splits int")
    run = GainsRun(spark.createDataFrame(rows, LEDGER), splits, none, schedule, rates, GainsOptions(each_year=True))
    return {(r.instrument_id, r.tax_year): (r.status, int(r.profit)) for r in run.results(list(range(2019, 2025))).collect()}


def test_failures_start_with_their_trade(spark):
    trades = [
        # An unknown currency in 2021, a split that leaves half a share of a trade in 2021, and a missing rate in 2021.
        ("U", 2020, 2, "EUR"), ("U", 2020, -1, "EUR"), ("U", 2021, 1, "GBP"), ("U", 2022, -1, "EUR"),
        ("S", 2020, 4, "EUR"), ("S", 2020, -2, "EUR"), ("S", 2021, 1, "EUR"), ("S", 2022, -2, "EUR"),
        ("R", 2020, 2, "CAD"), ("R", 2020, -1, "CAD"), ("R", 2021, -3, "CAD"), ("R", 2022, 4, "EUR"),
        # A short sale whose year has no rate, covered in a later year.
        ("C", 2021, -1, "CAD"), ("C", 2022, 1, "EUR"), ("C", 2023, -1, "EUR"),
    ]
    got = _made_up(spark, trades, {y: "fifo" for y in range(2019, 2025)})
    assert got["U", 2020] == ("OK", 1) and got["U", 2021][0] == got["U", 2022][0] == "ERROR"
    # One of the two shares left after the split costs 8, and sells for 10.
    assert got["S", 2020][0] == "OK" and got["S", 2021][0] == got["S", 2022][0] == "ERROR"
    assert [got["R", y][0] for y in (2020, 2021, 2022)] == ["OK", "ERROR", "ERROR"]
    assert [got["C", y][0] for y in (2021, 2022, 2023)] == ["ERROR", "ERROR", "OK"]


def test_a_strategy_gap_leaves_earlier_years(spark):
    trades = [("I", 2020, 5, "EUR"), ("I", 2020, -1, "EUR"), ("I", 2021, -1, "EUR"), ("I", 2022, -1, "EUR")]
    got = _made_up(spark, trades, {2020: "lifo", 2022: "lifo"})
    assert [got["I", y][0] for y in (2020, 2021, 2022)] == ["OK", "ERROR", "ERROR"]


def test_closings_are_the_open_lots_of_a_cut_ledger(tables, tmp_path):
    closings = jobs.year_end_closing(tables.spark, tables.base, str(tmp_path)).cache()
    year = 2021
    cut = ledger_ops.ledger_as_of(tables.degiro_ledger(), year)
    run = jobs.all_years_run(tables, cut, ALL_YEARS)
    failed = run.strategy_failed.unionByName(run.fractional_failed.withColumn("scenario", F.lit(""))).select(*HISTORY)
    lots = matching.open_lots(run.replayed).join(failed, list(HISTORY), "left_anti")
    columns = [*HISTORY, "seq", "side", "ts", "remaining_quantity", "price"]
    want = _rows(lots.select(columns))
    assert len(want) > 50 and _rows(closings.where(F.col("year") == year).select(columns)) == want


def test_a_year_follows_from_the_closing_before_it(tables, all_years, tmp_path):
    jobs.year_end_closing(tables.spark, tables.base, str(tmp_path), tax_year=2023)
    totals = tables.spark.read.option("header", True).csv(f"{tmp_path}/totals")
    columns = [*HISTORY, "income", "cost", "fees"]
    amounts = [F.col(c).cast("decimal(38,4)").alias(c) for c in columns[2:]]
    good = all_years.where("tax_year = 2023 and status = 'OK'").select(*HISTORY)
    got = totals.select(*HISTORY, *amounts).where("income != 0 or cost != 0 or fees != 0").join(good, list(HISTORY), "left_semi")
    want = all_years.where("tax_year = 2023 and (income != 0 or cost != 0 or fees != 0)").select(columns)
    assert want.count() > 10 and _rows(got) == _rows(want)


def _arrivals(tables):
    """The export rows dealt to two arrivals by file, so that late files reach into earlier years."""
    return [tables.deg_rows.where(F.pmod("file_id", F.lit(2)) == i) for i in range(2)]
