"""Worth of holdings month by month, previews of planned sales, and the figures to file."""

import os
import random
from calendar import monthrange
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from lotwise.operators import portfolio, reports
from lotwise.plans import jobs
from lotwise.plans import portfolio as owner

LEDGER = (
    "account_id string, instrument_id string, seq bigint, row_id bigint, ts timestamp_ntz, quantity bigint, price decimal(18,6), currency string"
)
RATES = "currency string, year int, rate decimal(10,4)"
CENT = Decimal("0.01")


def test_history_equals_a_plain_count(spark):
    draw = random.Random(3)
    rates = {("USD", 2019): Decimal(20), ("USD", 2020): Decimal("21.5"), ("USD", 2021): Decimal(22), ("EUR", 2019): Decimal(25), ("EUR", 2020): Decimal("26.1234")}
    trades = [
        (draw.choice("AB"), draw.choice("XYZ"), 0, i, datetime(2019, 3, 1) + timedelta(days=draw.randrange(900)), draw.choice((-3, -1, 2, 5)),
         Decimal(draw.randrange(1, 10**6)) / 10**4, draw.choice(("USD", "USD", "USD", "EUR")))
        for i in range(40)
    ]
    got = portfolio.portfolio_history(spark.createDataFrame(trades, LEDGER), spark.createDataFrame([(*k, r) for k, r in rates.items()], RATES), 2021)
    want = set()
    for account in "AB":
        first = min(t[4] for t in trades if t[0] == account)
        for year, month in ((y, m) for y in (2019, 2020, 2021) for m in range(1, 13) if (y, m) >= (first.year, first.month)):
            end = date(year, month, monthrange(year, month)[1])
            past = [t for t in trades if t[4].date() <= end]
            value = invested = Decimal(0)
            unvalued = 0
            for instrument in {t[1] for t in past if t[0] == account}:
                own = [t for t in past if t[:2] == (account, instrument)]
                latest = max((t for t in past if t[1] == instrument), key=lambda t: (t[4], t[3]))
                needed = [(t[7], t[4].year) for t in own] + [(latest[7], year)]
                if all(n in rates for n in needed):
                    value += sum(t[5] for t in own) * latest[6] * rates[latest[7], year]
                    invested += sum(t[5] * t[6] * rates[t[7], t[4].year] for t in own)
                else:
                    unvalued += 1
            value, invested = (x.quantize(CENT, ROUND_HALF_EVEN) for x in (value, invested))
            want.add((account, end, value, invested, value - invested, unvalued))
    assert {tuple(r) for r in got.collect()} == want and len(want) == got.count()


def test_preview_of_planned_sales(spark):
    lot = "account_id string, instrument_id string, seq bigint, ts timestamp_ntz, remaining_quantity bigint, price decimal(18,6), currency string, multiplier int, market_price decimal(18,6), market_currency string"
    held = lambda instrument, *lots, at="USD": [
        ("A", instrument, i, datetime(year, 5, 1), n, Decimal(price), currency, 1, Decimal(10), at) for i, (year, n, price, currency) in enumerate(lots, 1)
    ]
    lots = held("X", (2018, 2, 1, "USD"), (2023, 2, 9, "USD"), (2024, 1, 4, "USD")) + held("Y", (2023, 3, 5, "GBP")) + held("Z", (2018, 1, 5, "GBP"), at="GBP")
    frame = spark.createDataFrame(lots, lot)
    rates = spark.createDataFrame([("USD", y, Decimal(2)) for y in range(2018, 2025)], RATES)
    rows = portfolio.preview_sales(frame, portfolio.half_of_each(frame), rates, 2024).collect()
    got = {(r.instrument_id, r.strategy): (r.quantity, r.exempt_quantity, r.profit, r.best) for r in rows}
    assert len(got) == len(rows) == 15
    # Three of five shares: two old ones free of tax and one for 9; or those for 4, 9 and 9.
    assert got["X", "fifo"] == (3, 2, 2, True) and got["X", "lifo"] == (3, 0, 16, False)
    # A missing rate leaves no profit to compare, unless all shares are exempt.
    assert all(got["Y", s] == (2, 0, None, False) for s in jobs.STRATEGIES)
    assert got["Z", "fifo"] == (1, 1, 0, True) and got["Z", "micol"] == (1, 1, 0, False)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_figures_to_file(spark, folder):
    t = jobs.Tables(spark, folder)
    rows = owner.annual_return(spark, folder).collect()
    got = {(r.account_id, r.kind): r for r in rows}
    assert len(got) == len(rows)
    for (account, kind), r in got.items():
        parts = [p for (a, k), p in got.items() if a == account and k != "total"]
        if kind == "total":
            assert all(r[c] == sum(p[c] for p in parts) for c in ("income", "cost", "fees", "profit_after_fees", "tax", "errors"))
    options = jobs.all_years_run(t, t.ibkr_ledger("option"), jobs.ALL_YEARS, jobs.statement_options("option")).results([2024])
    want = {(r.account_id, r.income, r.tax, r.errors) for r in reports.tax_summary(options).collect()}
    assert want and {(r.account_id, r.income, r.tax, r.errors) for r in rows if r.kind == "options"} == want
    income = jobs.dividend_income(spark, folder).where("tax_year = 2024").groupBy("account_id").agg(F.bround(F.sum("amount_home"), 2).alias("n"))
    assert {r.account_id: r.income for r in rows if r.kind == "dividends"} == {r.account_id: r.n or 0 for r in income.collect()}


def test_figures_parse_statements_once(spark, folder, monkeypatch):
    class Parsed(Exception):
        pass

    def parse(lines):
        raise Parsed(lines.columns)

    monkeypatch.setattr("lotwise.sources.statements.parse_once", parse)
    with pytest.raises(Parsed, match="line_id"):
        owner.annual_return(spark, folder)


def test_denied_instruments_count_nowhere(spark, folder):
    symbols = [r.symbol for r in jobs.dividend_income(spark, folder).select("symbol").distinct().collect()]
    isins = [r.instrument_id for r in jobs.active_instruments(spark, folder).select("instrument_id").distinct().collect()]
    kinds = {r.kind for r in owner.annual_return(spark, folder, deny=symbols + isins).collect()}
    assert "dividends" not in kinds and "options" in kinds
    assert owner.annual_return(spark, folder, allow=[], deny=[]).count() == 0
