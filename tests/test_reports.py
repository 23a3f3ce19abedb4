"""A whole run over a small ledger: results per instrument, the account summary, the audit."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise.plans.gains import GainsOptions, GainsRun
from lotwise.operators import matching, reports, valuation
from lotwise.operators.ledger import year_end_positions
from lotwise.plans import exports
from lotwise.sources import config
from helpers import prepared, ts

LEDGER = (
    "account_id string, instrument_id string, seq bigint, row_id bigint, instrument_name string, ts timestamp_ntz, "
    "quantity bigint, price decimal(18,6), currency string, fee decimal(18,6), fee_currency string, multiplier int"
)


def _ledger(spark):
    rows = [
        # A long position partly sold a year later.
        ("A1", "XX0000000001", 1, 1, "ALPHA", datetime(2023, 4, 3, 9), 12, Decimal(50), "USD", Decimal(3), "USD", 1),
        ("A1", "XX0000000001", 2, 2, "ALPHA", datetime(2024, 6, 3, 9), -5, Decimal(80), "USD", Decimal(2), "USD", 1),
        # A currency without rates: the instrument fails alone.
        ("A1", "XX0000000002", 1, 3, "BETA", datetime(2024, 1, 2, 10), 1, Decimal(10), "GBP", Decimal(0), "GBP", 1),
        ("A1", "XX0000000002", 2, 4, "BETA", datetime(2024, 2, 1, 10), -1, Decimal(12), "GBP", Decimal(0), "GBP", 1),
        # Buys only.
        ("A1", "XX0000000003", 1, 5, "GAMMA", datetime(2024, 5, 1, 10), 3, Decimal(7), "USD", Decimal(0), "USD", 1),
    ]
    return spark.createDataFrame(rows, LEDGER)


@pytest.fixture(scope="module")
def run(spark):
    rates = spark.createDataFrame(
        [("USD", 2023, Decimal("19")), ("USD", 2024, Decimal("18.5"))], "currency string, year int, rate decimal(10,4)"
    )
    schedule = spark.createDataFrame([("A1", 2023, "fifo"), ("A1", 2024, "fifo")], "account_id string, year int, strategy string")
    splits = spark.createDataFrame([], "split_id bigint, symbol string, isin string, report_date date, numerator bigint, denominator bigint")
    expectations = spark.createDataFrame([], "isin string, history_before date, min_splits int")
    return GainsRun(_ledger(spark), splits, expectations, schedule, rates, GainsOptions(tax_year=2024))


def test_results_per_instrument(run):
    got = {r.instrument_id: r for r in run.results().collect()}
    alpha = got["XX0000000001"]
    assert (alpha.status, alpha.income, alpha.cost, alpha.profit) == ("OK", 5 * 80 * Decimal("18.5"), 5 * 50 * 19, 2650)
    # The buy fee at its own year's rate, carried by the first match, plus the sale fee.
    assert alpha.fees == 3 * 19 + 2 * Decimal("18.5")
    beta = got["XX0000000002"]
    assert (beta.status, beta.income, beta.fees) == ("ERROR", Decimal(0), Decimal(0))
    assert got["XX0000000003"].status == "No sales"
    assert {r.instrument_name for r in got.values()} == {"ALPHA", "BETA", "GAMMA"}


def test_tax_summary_rounds_and_counts_errors(run):
    row = reports.tax_summary(run.results().select(*reports.RESULT_COLUMNS)).collect()[0]
    assert (row.income, row.cost, row.fees, row.profit) == (7400, 4750, 94, 2650)
    assert (row.profit_after_fees, row.errors, row.tax) == (2556, 1, Decimal("383.40"))


def test_pairing_audit_links_sale_and_lot(run):
    rows = reports.pairing_audit(run.adjusted, run.valued).orderBy("pair_id", "side").collect()
    alpha = [r for r in rows if r.instrument_id == "XX0000000001"]
    assert [(r.pair_id, r.side, r.quantity) for r in alpha] == [
        ("2024-06-03T09:00:00_0", "close", -5),
        ("2024-06-03T09:00:00_0", "open", 5),
    ]
    assert alpha[1].ts == datetime(2023, 4, 3, 9)


def test_one_year_results_replay_active_histories_only(run, spark):
    only = GainsRun(
        run._raw_ledger, run.split_table, run.expectations, run._raw_schedule, run.rates,
        GainsOptions(tax_year=2023, results_only=True, deny=["XX0000000002"]),
    )
    assert {r.instrument_id for r in only.ledger.collect()} == {"XX0000000001"}
    assert [(r.instrument_id, r.status) for r in only.results().collect()] == [("XX0000000001", "No sales")]


def test_exports_keep_every_year_and_all_text(run, spark, tmp_path):
    counts = exports.export_reports(run, run.results(), str(tmp_path))
    assert {(r.kind, r.tax_year): r.rows for r in counts.collect()} == {("results", 2024): 3, ("pairings", 2024): 4}
    rows = [("USD", None, datetime(2022, 5, 9, 20, 25), ' A "B", C  ', "SYM", None, 2, 1, 7, n) for n in (3, 4)]
    names = "currency string, report_date date, ts timestamp_ntz, description string, symbol string, isin string, numerator bigint, denominator bigint, file_id bigint, line_no int"
    back = exports.export_splits(spark.createDataFrame(rows, names), f"{tmp_path}/table").orderBy("line_no").collect()
    assert [(r.file_id, r.line_no, r.isin, r.report_date) for r in back] == [(7, 3, None, None), (7, 4, None, None)]
    written = config.read_split_csv(spark, f"{tmp_path}/table/splits").first()
    assert (written.date_time, written.description) == ("2022-05-09 20:25:00", ' A "B", C  ')


def test_names_with_line_breaks_are_one_row(run, tmp_path):
    results = run.results().withColumn("instrument_name", F.concat("instrument_name", F.lit("\n second line ")))
    counts = exports.export_reports(run, results, str(tmp_path)).where("kind = 'results'")
    assert [r.rows for r in counts.collect()] == [3]
    back = results.sparkSession.read.options(**config.CSV_OPTIONS).csv(f"{tmp_path}/results")
    assert sorted(r.instrument_name for r in back.collect()) == sorted(r.instrument_name for r in results.collect())


def test_positions_start_with_the_first_trade(spark):
    ledger = spark.createDataFrame(
        [("A1", "I1", datetime(1998, 2, 2), 10), ("A1", "I1", datetime(2001, 2, 2), 5)],
        "account_id string, instrument_id string, ts timestamp_ntz, quantity bigint",
    )
    none = spark.createDataFrame([], "account_id string, instrument_id string, kind string, quantity bigint, sale_ts timestamp_ntz, buy_ts timestamp_ntz")
    got = {r.year: r.long for r in year_end_positions(ledger, none, 2002).collect()}
    assert got == {1998: 10, 1999: 10, 2000: 10, 2001: 15, 2002: 15}


def test_missing_rates_are_found_without_moving_the_ledger(spark):
    rates = spark.createDataFrame([(2024, "USD", Decimal("20.0"))], "year int, currency string, rate decimal(10,4)")
    trades = prepared(spark, [("2024-01-01", 5, 1), ("2025-01-01", -5, 1)]).withColumn("row_id", F.col("seq") + 10)
    found = valuation.fx_convert_issues(trades, rates, "deg", "row_id")
    assert [(r.ref, r.code, r.detail) for r in found.collect()] == [(12, "no_rate", "USD 2025")]
    assert "hashpartitioning(account_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_divisions_by_zero_are_found_without_average_costs(spark):
    trades = prepared(spark, [("2024-01-01", 5, 1), ("2024-01-02", -7, 1), ("2024-01-03", 2, 1), ("2024-01-04", 3, 1)])
    failures = lambda **options: [(r.seq, r.ts) for r in matching.bep_failures(matching.replay(trades, **options)).collect()]
    assert failures(average=False, divisions=True) == failures(average=True) == [(3, ts("2024-01-03"))]
    assert failures(average=False) == []
