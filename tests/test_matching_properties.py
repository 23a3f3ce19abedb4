"""Lot matching over many random histories, checked against plain Python.

The histories are random but seeded; they include same-instant trades, sales from a
flat position and shorts, so every branch of the fold is exercised.
"""

import random
import time
from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from helpers import PREPARED_SCHEMA
from lotwise import STRATEGIES
from lotwise.operators import intervals
from lotwise.operators.matching import replay
from lotwise.operators.replay import TIERS, _Lots, _Row, _values

START = datetime(2020, 1, 1, 10, 0)


def _histories(seed=7, n=60):
    rng = random.Random(seed)
    out = {}
    for h in range(n):
        t = START
        trades = []
        for seq in range(1, rng.randint(1, 25) + 1):
            t = t + timedelta(days=rng.choice([0, 0, 1, 3, 10, 40, 200]))
            q = rng.choice([1, 2, 5, 10, 20]) * (1 if rng.random() < 0.6 else -1)
            trades.append((seq, t, q, Decimal(rng.randint(50, 150))))
        out[f"I{h:03d}"] = trades
    return out


HISTORIES = _histories()


def _frame(spark, strategy):
    rows = []
    for inst, trades in HISTORIES.items():
        for seq, t, q, p in trades:
            rows.append(("", "A1", inst, seq, t, q, p, "USD", Decimal(1), "USD", 1, Decimal(1), strategy if q < 0 else None))
    return spark.createDataFrame(rows, PREPARED_SCHEMA)


# Price factors by the days between two lots: under 20, under 75, any.
FACTORS = {
    "max_cost": (1, ["1.02", "1.08", "1.15"]), "min_cost": (-1, ["0.97", "0.90", "0.75"]), "micol": (-1, ["0.97", "0.75", "0.085"]),
}


def _choose(lots, strategy):
    """The lot of `lots` (oldest first) that a sale takes from."""
    if strategy == "fifo":
        return lots[0]
    choice = lots[-1]
    if strategy == "lifo":
        return choice
    sign, factors = FACTORS[strategy]
    for lot in reversed(lots[:-1]):
        days = (choice[1] - lot[1]).days
        allowed = [f for f, most in zip(factors, (20, 75, 10**9)) if days < most]
        if any(sign * lot[3] > sign * choice[3] * Decimal(f) for f in allowed):
            choice = lot
    return choice


def _brute(trades, strategy, discard=False):
    """Matching written as plainly as possible: (sale, buy, qty, cover) in order, and what stays open."""
    lots, shorts, out = [], deque(), []
    for seq, t, q, price in trades:
        if q > 0:
            left = q
            while left and shorts:
                s = shorts[0]
                take = min(left, s[1])
                out.append((s[0], seq, take, True))
                left -= take
                s[1] -= take
                if s[1] == 0:
                    shorts.popleft()
            lots.append([seq, t, left, price])
        else:
            need = -q
            held = [lot for lot in lots if lot[2] > 0 and lot[1] < t]
            if discard and sum(lot[2] for lot in held) < need:
                lots = [lot for lot in lots if lot[1] >= t]
                held = []
            while need and held:
                lot = _choose(held, strategy)
                take = min(need, lot[2])
                out.append((seq, lot[0], take, False))
                lot[2] -= take
                need -= take
                held = [lot for lot in held if lot[2] > 0]
            if need:
                shorts.append([seq, need])
    return out, {lot[0]: lot[2] for lot in lots if lot[2]} | {s[0]: -s[1] for s in shorts}


def _numbered(pairs):
    """Matches numbered within each sale in order of creation."""
    per_sale = defaultdict(list)
    for s, b, q, c in pairs:
        per_sale[s].append((b, q, c))
    return sorted((s, i, b, q, c) for s, items in per_sale.items() for i, (b, q, c) in enumerate(items, start=1))


def _replayed(spark, strategy, **options):
    r = replay(_frame(spark, strategy), **options).collect()
    matches = defaultdict(list)
    opened = defaultdict(dict)
    for row in r:
        if row.kind == "match":
            matches[row.instrument_id].append(row)
        elif row.kind == "open":
            opened[row.instrument_id][row.seq] = row.remaining_quantity
    return matches, opened


@pytest.mark.parametrize("strategy,oversell", [*((s, "match") for s in STRATEGIES), ("max_cost", "discard")])
def test_matches_and_open_lots_equal_plain_python(spark, strategy, oversell):
    matches, opened = _replayed(spark, strategy, oversell=oversell)
    for inst, trades in HISTORIES.items():
        pairs, left = _brute(trades, strategy, oversell == "discard")
        assert sorted((m.sale_seq, m.match_no, m.buy_seq, m.quantity, m.is_short_cover) for m in matches[inst]) == _numbered(pairs), inst
        assert dict(opened[inst]) == left, inst


def test_fifo_by_intervals_equals_plain_python(spark, monkeypatch):
    # Parts of a few trades, so that every history has several.
    monkeypatch.setattr(intervals, "PART_TRADES", 4)
    ledger = _frame(spark, "fifo")
    instant = {r.instrument_id for r in intervals.same_instant_histories(ledger).collect()}
    mixed = {i for i, trades in HISTORIES.items() if any(a[1] == b[1] and a[2] * b[2] < 0 for a in trades for b in trades)}
    assert instant == mixed and 5 < len(instant) < len(HISTORIES) - 5
    got = defaultdict(list)
    for m in intervals.fifo_matches(ledger.where(~F.col("instrument_id").isin(*instant))).collect():
        got[m.instrument_id].append((m.sale_seq, m.match_no, m.buy_seq, m.quantity, m.is_short_cover))
    for inst, trades in HISTORIES.items():
        if inst not in instant:
            assert sorted(got[inst]) == _numbered(_brute(trades, "fifo")[0]), inst


def test_average_cost_equals_plain_python(spark):
    """Buys move the average, sales leave it; from a flat position on there is none."""
    got = {(r.instrument_id, r.seq): r.bep for r in replay(_frame(spark, "fifo"), want_bep=True).where("kind = 'bep'").collect()}
    for inst, trades in HISTORIES.items():
        shares, cost, failed = 0, Fraction(0), False
        for seq, _, q, price in trades:
            average = None
            if q < 0:
                failed = failed or shares == 0
                average = None if failed else cost / shares
                cost += q * (average or 0)
            else:
                cost += q * Fraction(price)
                failed = failed or shares + q == 0
                average = None if failed else cost / (shares + q)
            shares += q
            value = got[inst, seq]
            assert (value is None) if average is None else abs(Fraction(value) - average) < Fraction(1, 10**15), (inst, seq)


def test_lots_by_price_take_few_steps():
    """Made-up prices fall from lot to lot, so a plain walk would pass all of them for each sale."""
    lots = _Lots(_Row(i, i * 10**9, 1, Decimal(100_000 - i), "USD", None, None, 1, None, None) for i in range(50_000))
    started = time.process_time()
    for _ in range(3_000):
        lots.drop(lots.by_price(10**18, TIERS["min_cost"]))
    assert time.process_time() - started < 5


def test_copied_lots_are_equal_and_independent():
    lot = _Row(1, 2, -3, Decimal(4), "USD", Decimal(5), "EUR", 100, Decimal(6), "lifo")
    lot.remaining, lot.fee_free, lot.bep, lot.matches, lot.matched = 2, False, Decimal(7), 1, True
    other = lot.copy()
    assert all(getattr(other, name) == getattr(lot, name) for name in _Row.__slots__)
    other.remaining = 1
    assert lot.remaining == 2


def test_columns_are_read_as_arrow_reads_them():
    price = pa.decimal128(18, 6)
    columns = [
        pa.array(["a", None, "b", "a", ""]), pa.array([None, None], pa.string()), pa.array([Decimal("1.5"), None, Decimal("-2"), Decimal("1.5")], price),
        pa.array([], price), pa.array([1, 2**60]), pa.array([2**60 + 1, None]), pa.array([True, False]), pa.array([True, None]),
    ]
    for column in columns:
        got = _values(column)
        assert got == column.to_pylist() and [type(v) for v in got] == [type(v) for v in column.to_pylist()]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_quantities_balance_and_fees_are_carried_once(spark, strategy):
    matches, opened = _replayed(spark, strategy)
    for inst, trades in HISTORIES.items():
        by_seq = {seq: (t, q) for seq, t, q, _ in trades}
        used = defaultdict(int)
        carriers = defaultdict(list)
        for m in matches[inst]:
            used[m.sale_seq] += m.quantity
            used[m.buy_seq] += m.quantity
            # The fee goes with the first match, in the order of the trades that make them.
            carriers[m.buy_seq].append((max(m.sale_seq, m.buy_seq), m.sale_seq, not m.carries_buy_fee))
            sale_t, buy_t = by_seq[m.sale_seq][0], by_seq[m.buy_seq][0]
            if m.is_short_cover:
                assert m.buy_seq > m.sale_seq
            else:
                assert buy_t < sale_t
        for seq, (_, q) in by_seq.items():
            left = opened[inst].get(seq, 0)
            assert used[seq] + abs(left) == abs(q), (inst, seq)
            assert (left >= 0) if q > 0 else (left <= 0)
        assert all([not c[2] for c in sorted(found)] == [True] + [False] * (len(found) - 1) for found in carriers.values())


def test_partitions_and_batch_size_do_not_change_the_result(spark):
    base = sorted(tuple(r) for r in replay(_frame(spark, "max_cost")).collect())
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
        again = sorted(tuple(r) for r in replay(_frame(spark, "max_cost")).collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert again == base


@pytest.mark.parametrize("year", [2020, 2021])
def test_compared_strategies_match_a_replay_of_each(spark, year):
    """Matches and unmatched sales of one year under each strategy, earlier years FIFO."""
    columns = [
        "instrument_id", "kind", "sale_seq", "match_no", "buy_seq", "quantity", "is_short_cover", "carries_buy_fee", "strategy",
    ]
    event_year = F.year(F.greatest("sale_ts", "buy_ts"))
    rows = lambda df: sorted(map(str, df.where(F.col("kind").isin("match", "unmatched") & (event_year == year)).select(columns).collect()))
    fifo = _frame(spark, "fifo")
    compared = replay(fifo, average=False, compare_year=year).cache()
    for strategy in STRATEGIES:
        own = F.when((F.col("quantity") < 0) & (F.year("ts") == year), F.lit(strategy)).otherwise(F.col("strategy"))
        alone = rows(replay(fifo.withColumn("strategy", own)))
        assert len(alone) > 20
        assert rows(compared.where(F.col("scenario") == strategy)) == alone
