"""Merging overlapping re-exports: copies per file, earliest file wins, upserts equal one merge."""

from datetime import datetime
from decimal import Decimal

from lotwise.operators import ledger as ledger_ops

LEDGER = (
    "row_id bigint, file_id bigint, line_no int, account_id string, instrument_id string, ts timestamp_ntz, "
    "quantity bigint, price decimal(18,6), currency string, fee decimal(18,6), fee_currency string, order_id string"
)
T1 = datetime(2021, 3, 1, 10, 0)
T2 = datetime(2021, 3, 2, 11, 0)


def _rows():
    """Made-up fills: two identical fills in file 1, re-exported once in file 2 and twice in file 3."""
    fill = ("A1", "XX0000000001", T1, 5, Decimal(10), "EUR", Decimal(1), "EUR", "o1")
    other = ("A1", "XX0000000001", T2, -5, Decimal(12), "EUR", None, None, None)
    return [
        (1, 1, 2, *fill), (2, 1, 3, *fill), (3, 1, 4, *other),
        (4, 2, 2, *fill),
        (5, 3, 2, *fill), (6, 3, 3, *fill), (7, 3, 4, *fill), (8, 3, 5, *other), (9, 3, 6, *other),
    ]


def _frames(spark, files=None):
    rows = [r for r in _rows() if files is None or r[1] in files]
    exported = spark.createDataFrame(
        [(1, datetime(2021, 4, 1)), (2, datetime(2021, 3, 15)), (3, datetime(2021, 5, 1))],
        "file_id bigint, exported_at timestamp_ntz",
    )
    return spark.createDataFrame(rows, LEDGER), exported


def _kept(df):
    return sorted((r.quantity, r.copy, r.row_id) for r in df.collect())


def test_copies_come_from_the_earliest_file_holding_them(spark):
    led, exported = _frames(spark)
    got = _kept(ledger_ops.merge_exports(led, exported))
    # The buy: copy 1 from file 2 (earliest export), copy 2 from file 1, copy 3 only in file 3.
    # The sale (null fee and order id): copy 1 from file 1, copy 2 only in file 3.
    assert got == [(-5, 1, 3), (-5, 2, 9), (5, 1, 4), (5, 2, 2), (5, 3, 7)]


def test_upserting_file_by_file_equals_one_merge(spark):
    whole, exported = _frames(spark)
    expected = _kept(ledger_ops.merge_state(whole, exported))
    state = None
    for files in ([3], [1], [2]):
        led, _ = _frames(spark, set(files))
        state = (
            ledger_ops.merge_state(led, exported)
            if state is None
            else ledger_ops.upsert_exports(state, led, exported)
        )
        state = spark.createDataFrame(state.collect(), state.schema)
    assert _kept(state) == expected
