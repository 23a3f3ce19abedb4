"""Stock splits: which splits apply, restated trades, fractional steps and coverage."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import ts
from lotwise.operators import splits

LEDGER = "account_id string, instrument_id string, seq bigint, ts timestamp_ntz, quantity bigint, price decimal(18,6)"
SPLITS = "split_id bigint, symbol string, isin string, report_date date, numerator bigint, denominator bigint"
ISIN = "XX0000000001"


def _ledger(spark, trades, instrument=ISIN):
    rows = [("A1", instrument, i, ts(t), q, Decimal(str(p))) for i, (t, q, p) in enumerate(trades, start=1)]
    return spark.createDataFrame(rows, LEDGER)


def _splits(spark, rows):
    return spark.createDataFrame(rows, SPLITS)


def _adjusted(spark, trades, split_rows, key="isin", instrument=ISIN):
    led = _ledger(spark, trades, instrument)
    app = splits.applicable_splits(led, _splits(spark, split_rows), key)
    out = splits.split_adjust(led, app).orderBy("seq").collect()
    return [(r.quantity, r.price, r.split_ratio) for r in out]


def test_two_splits_multiply(spark):
    both = [(1, "SYM", ISIN, date(2022, 5, 9), 7, 1), (2, "SYM", ISIN, date(2023, 5, 9), 4, 1)]
    assert _adjusted(spark, [("2021-03-02 09:00:00", 3, 840)], both) == [(84, Decimal(30), Decimal(28))]


def test_price_is_rounded_at_each_step(spark):
    # Two 3-for-2 steps: 0.1, 0.066667, 0.044445. One step of 2.25 would give 0.044444.
    both = [(1, "SYM", ISIN, date(2022, 5, 9), 3, 2), (2, "SYM", ISIN, date(2023, 5, 9), 3, 2)]
    assert _adjusted(spark, [("2021-03-02 09:00:00", 12, "0.1")], both) == [(27, Decimal("0.044445"), Decimal("2.25"))]


def test_a_split_restates_only_trades_before_its_date(spark):
    trades = [("2021-03-02 09:00:00", 6, 90), ("2022-05-09 09:00:00", 4, 32), ("2022-06-01 09:00:00", 2, 31)]
    got = _adjusted(spark, trades, [(1, "SYM", ISIN, date(2022, 5, 9), 3, 1)])
    assert got == [(18, Decimal(30), Decimal(3)), (4, Decimal(32), Decimal(1)), (2, Decimal(31), Decimal(1))]


def test_fractional_step_fails_the_whole_history(spark):
    led = _ledger(spark, [("2021-03-02 09:00:00", 5, 11), ("2021-04-02 09:00:00", 4, 11)])
    app = splits.applicable_splits(led, _splits(spark, [(1, "SYM", ISIN, date(2022, 5, 9), 5, 2)]))
    failing = splits.fractional_split_check(led, app).collect()
    assert [(r.seq, r.step, r.quantity_before) for r in failing] == [(1, 1, 5)]
    assert splits.split_adjust(led, app).count() == 0


def test_duplicate_split_counts_once_by_isin_and_by_symbol(spark):
    rows = [(n, "SYM", ISIN, date(2022, 5, 9), 4, 1) for n in (1, 2)]
    for key, instrument in (("isin", ISIN), ("symbol", "SYM")):
        assert _adjusted(spark, [("2021-03-02 09:00:00", 5, 12)], rows, key, instrument) == [(20, Decimal(3), Decimal(4))]


def test_reverse_split_and_unit_ratio(spark):
    both = [(1, "SYM", ISIN, date(2022, 5, 9), 1, 8), (2, "SYM", ISIN, date(2023, 5, 9), 3, 3)]
    assert _adjusted(spark, [("2021-03-02 09:00:00", 16, 2)], both) == [(2, Decimal(16), Decimal("0.125"))]


def test_split_before_the_first_trade_does_not_apply(spark):
    led = _ledger(spark, [("2021-03-01 10:00:00", 1, 10)])
    app = splits.applicable_splits(led, _splits(spark, [(1, "SYM", ISIN, date(2021, 1, 5), 2, 1)]))
    assert app.count() == 0


def test_coverage_check_flags_histories_missing_expected_splits(spark):
    led = _ledger(spark, [("2020-01-02 10:00:00", 1, 10)])
    app = splits.applicable_splits(led, _splits(spark, [(1, "SYM", ISIN, date(2021, 1, 5), 2, 1)]))
    exp = spark.createDataFrame([(ISIN, date(2021, 6, 1), 2)], "isin string, history_before date, min_splits int")
    flagged = splits.split_coverage_check(led, app, exp).collect()
    assert [(r.applied, r.min_splits) for r in flagged] == [(1, 2)]
    enough = spark.createDataFrame([(ISIN, date(2021, 6, 1), 1)], "isin string, history_before date, min_splits int")
    assert splits.split_coverage_check(led, app, enough).count() == 0
    assert splits.split_coverage_check(led.filter(F.lit(False)), app, exp).count() == 0
