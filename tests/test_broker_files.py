"""Loading the brokers' own files, strict import and the split table refresh; all input is made up here."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest

from lotwise.operators import matching, splits, valuation
from lotwise.operators.replay import TIERS
from lotwise.plans import jobs

ENGLISH = "Date,Time,Product,ISIN,Reference,Venue,Quantity,Price,,Local value,,Value,,Exchange rate,Transaction and/or third,,Total,,Order ID"
CZECH = "Datum,Čas,Produkt,ISIN,Reference,Venue,Počet,Cena,,Hodnota v domácí měně,,Hodnota,,Směnný kurz,Transaction and/or third,,Celkem,,ID objednávky"
TRADE = "02-03-2022,10:15,{},XX0000000001,XET,,5,10.5000,USD,-52.50,USD,-48.00,EUR,1.0938,-1.00,EUR,-49.00,EUR,{}"


def _put(root, folder, content):
    path = root / folder
    path.mkdir(parents=True)
    (path / "export.csv").write_bytes(content.encode())


def test_statement_lines_keep_their_text_and_number_over_blocks(spark, tmp_path):
    _put(tmp_path, "in/account_id=U1/file_id=1", 'a,"x\r\ny"\n\n  b \rlast')
    many = [f"line {i}" for i in range(3000)]
    _put(tmp_path, "in/account_id=U2/file_id=2", "\n".join(many) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = jobs.load_statement_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("file_id", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.line_no, r.line) for r in got if r.file_id == 1] == [(1, 'a,"x'), (2, 'y"'), (3, ""), (4, "  b "), (5, "last")]
    assert [(r.line_no, r.line) for r in got if r.file_id == 2] == list(enumerate(many, 1))
    assert len({r.line_id for r in got}) == len(got)
    with pytest.raises(ValueError, match=r"ibkr 1 \(options, stocks\)"):
        jobs.load_statement_files(spark, str(tmp_path / "in"), str(tmp_path / "strict"), strict_mode=True)


def test_refreshed_split_table_gains_new_splits_once(spark):
    day = date(2023, 5, 8)
    table = spark.createDataFrame(
        [(1, "USD", day, "", "known", "A", "I1", 2, 1), (2, "USD", day, "", "differs", "B", "I2", 3, 1)],
        "split_id bigint, currency string, report_date date, date_time string, description string, symbol string, isin string, "
        "numerator bigint, denominator bigint",
    )
    reported = spark.createDataFrame(
        [
            (7, 1, "A", "I1", day, 2, 1), (7, 2, "B", "I2", day, 6, 2), (8, 1, "C", "I3", day, 5, 1), (8, 2, "C", "I3", day, 5, 1),
            (9, 1, "C", "I3", day, 5, 1), (9, 2, "D", "I4", None, 5, 1), (9, 3, "E", "I5", day, 1, 4), (9, 4, "E", "I5", day, 1, 5),
        ],
        "file_id bigint, line_no int, symbol string, isin string, report_date date, numerator bigint, denominator bigint",
    ).selectExpr("*", "'USD' as currency", "'text' as description")
    compared = splits.compare_splits(table, reported)
    got = {r.isin: (r.status, r.numerator, r.denominator, r.statement_files) for r in compared.collect()}
    assert got == {"I1": ("known", 2, 1, 1), "I2": ("conflict", 3, 1, 1), "I3": ("new", 5, 1, 2), "I5": ("conflict", 1, 4, 1)}
    refreshed = splits.with_new_splits(table, compared)
    assert sorted(r.isin for r in refreshed.collect()) == ["I1", "I2", "I3"]
    assert splits.compare_splits(refreshed, reported).where("status = 'new'").count() == 0


LEDGER = (
    "account_id string, instrument_id string, seq bigint, row_id bigint, ts timestamp_ntz, quantity bigint, price decimal(18,6), "
    "currency string, fee decimal(18,6), fee_currency string, multiplier int"
)


def _trade(account, seq, row_id, ts, quantity, price):
    return (account, "I1", seq, row_id, ts, quantity, Decimal(price), "USD", Decimal(0), "USD", 1)


def test_outlook_values_lots_at_the_latest_price_of_any_account(spark):
    ledger = spark.createDataFrame([
        _trade("A", 1, 1, datetime(2021, 1, 1, 9), 10, "4"), _trade("A", 2, 2, datetime(2021, 6, 1), -3, "5"),
        _trade("B", 1, 3, datetime(2022, 2, 1), 1, "6"), _trade("B", 2, 4, datetime(2022, 2, 1), 1, "7"),
    ], LEDGER)
    rates = spark.createDataFrame([("USD", 2021, Decimal(20)), ("USD", 2022, Decimal(30))], "currency string, year int, rate decimal(10,4)")
    lots = matching.open_lots(matching.replay(matching.with_constant_strategy(ledger, "fifo")))
    got = valuation.holdings_outlook(valuation.held_at_market(lots, ledger), rates, 2022).orderBy("account_id", "seq").collect()
    assert [(r.account_id, r.seq, r.remaining_quantity, r.market_price, r.unrealised_profit) for r in got] == [
        ("A", 1, 7, 7, 7 * (7 * 30 - 4 * 20)), ("B", 1, 1, 7, 30), ("B", 2, 1, 7, 0),
    ]
    assert got[0].exempt_from == datetime(2024, 1, 2, 9)
    unknown = valuation.holdings_outlook(valuation.held_at_market(lots, ledger), rates, 2023)
    assert {r.unrealised_profit for r in unknown.collect()} == {None}


def test_tiers_and_holding_period_are_arguments(spark):
    ledger = spark.createDataFrame([
        _trade("A", 1, 1, datetime(2018, 1, 1), 1, "10.1"), _trade("A", 2, 2, datetime(2021, 3, 1), 1, "10"),
        _trade("A", 3, 3, datetime(2022, 1, 1), -1, "12"),
    ], LEDGER)
    prepared = matching.with_constant_strategy(ledger, "max_cost")
    any_price = {name: (tier[0], *[Decimal(1)] * 3) for name, tier in TIERS.items()}
    bought = lambda **rules: [r.buy_seq for r in matching.matches(matching.replay(prepared, **rules)).collect()]
    assert bought() == [2] and bought(tiers=any_price) == [1]
    rates = spark.createDataFrame([("USD", y, Decimal(20)) for y in range(2018, 2023)], "currency string, year int, rate decimal(10,4)")
    replayed = matching.replay(prepared, tiers=any_price)
    exempt = lambda **rules: [r.exempt for r in valuation.value_matches(replayed, rates, **rules).collect()]
    assert exempt() == [True] and exempt(holding_days=1825) == [False]
