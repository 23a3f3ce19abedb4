"""Sources: export rows and multi-section statements, built here as small made-up files."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from lotwise.functions import csv_fields
from lotwise.operators.ledger import instrument_by_prefix
from lotwise.sources import config, degiro, dividends, statements

LINES = "line_id bigint, account_id string, file_id bigint, line_no int, line string"
STOCK_HEADER = (
    "Trades,Header,DataDiscriminator,Asset Category,Currency,Symbol,Date/Time,Exchange,Quantity,"
    "T. Price,C. Price,Proceeds,Comm/Fee,Basis,Realized P/L,MTM P/L,Code"
)


def _lines(spark, files):
    """Statement lines from {file_id: [line, ...]}; every line here is invented for the test."""
    rows, lid = [], 0
    for file_id, lines in files.items():
        for no, line in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, f"U{file_id:08d}", file_id, no, line))
    return spark.createDataFrame(rows, LINES)


def test_stock_rows_bind_their_header_and_parse_thousands(spark):
    lines = _lines(spark, {1: [
        "Statement,Header,Field Name,Field Value",
        STOCK_HEADER,
        'Trades,Data,Order,Stocks,USD,ACME,"2022-01-03, 09:30:01",NYSE,"1,200",10.5,10.6,-12600,-1,12600,0,0,O',
        'Trades,Data,Order,Stocks,USD,ACME,"2022-01-04, 09:30:01",NYSE,-200,11,10.6,2200,-1,-2200,0,0,C',
        'Trades,Data,Order,Stocks,USD,ACME,"2022-01-05, 09:30:01",NYSE,-200,11,10.6,2200,-1',
        'Trades,Data,Order,Stocks,USD,ACME,"not a time",NYSE,-5,11,10.6,55,-1,-55,0,0,C',
        "Trades,SubTotal,,Stocks,USD,ACME,,,800,,,,-3,,,,",
    ]})
    rows = statements.scan_ibkr_stocks(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.quantity, r.price, r.fee) for r in rows] == [
        (3, Decimal(1200), Decimal("10.5"), Decimal(-1)),
        (4, Decimal(-200), Decimal(11), Decimal(-1)),
        (6, Decimal(-5), Decimal(11), Decimal(-1)),
    ]
    assert rows[0].ts == datetime(2022, 1, 3, 9, 30, 1)
    assert rows[2].ts is None
    codes = {r.code for r in statements.statement_sections_issues(lines).collect()}
    assert codes == {"bad_width"}


def test_wrong_width_on_the_first_row_fails_the_section(spark):
    lines = _lines(spark, {2: [
        STOCK_HEADER,
        'Trades,Data,Order,Stocks,USD,ACME,"2022-01-05, 09:30:01",NYSE,-200,11,10.6,2200,-1',
        'Trades,Data,Order,Stocks,USD,ACME,"2022-01-04, 09:30:01",NYSE,-200,11,10.6,2200,-1,-2200,0,0,C',
    ]})
    assert statements.scan_ibkr_stocks(lines).count() == 0
    codes = [r.code for r in statements.statement_sections_issues(lines).collect()]
    assert codes == ["bad_width_first"]


def test_data_before_header_and_missing_header_are_errors(spark):
    lines = _lines(spark, {
        3: ['Trades,Data,Order,Stocks,USD,ACME,"2022-01-04, 09:30:01",NYSE,-200,11,10.6,2200,-1,-2200,0,0,C', STOCK_HEADER],
        4: ["Statement,Header,Field Name,Field Value"],
    })
    assert statements.scan_ibkr_stocks(lines).count() == 0
    codes = sorted(r.code for r in statements.statement_sections_issues(lines).collect())
    assert codes == ["data_before_header", "no_trades_header"]


def test_option_rows_bind_a_later_header_and_get_multiplier_100(spark):
    lines = _lines(spark, {5: [
        STOCK_HEADER,
        'Trades,Data,Order,Stocks,USD,ACME,"2022-01-04, 09:30:01",NYSE,5,11,10.6,-55,-1,55,0,0,O',
        "Trades,Header,DataDiscriminator,Asset Category,Currency,Symbol,Date/Time,Quantity,T. Price,C. Price,Proceeds,Comm/Fee,Basis,Code",
        'Trades,Data,Order,Equity and Index Options,USD,ACME 20JAN23 10 C,"2022-02-01, 10:00:00",1,2,2.1,-200,-0.7,200,O',
    ]})
    led = statements.normalize_ibkr(lines).orderBy("asset").collect()
    assert [(r.asset, r.instrument_id, r.quantity, r.fee, r.multiplier) for r in led] == [
        ("option", "ACME 20JAN23 10 C", 1, Decimal("0.7"), 100),
        ("stock", "ACME", 5, Decimal(1), 1),
    ]


def test_split_ratio_text(spark):
    header = "Corporate Actions,Header,Asset Category,Currency,Report Date,Date/Time,Description,Quantity,Proceeds,Value,Realized P/L,Code"
    lines = _lines(spark, {6: [
        header,
        'Corporate Actions,Data,Stocks,USD,2022-06-06,"2022-06-03, 20:25:00","ACME(XX0000000001) Split 5 for 1 (ACME, ACME INC, XX0000000001)","400",0,0,0,',
        'Corporate Actions,Data,Stocks,USD,2022-07-06,"2022-07-03, 20:25:00","ACME(XX0000000001) SPLIT 1 FOR 10 (ACME, ACME INC, XX0000000001)","-360",0,0,0,',
        'Corporate Actions,Data,Stocks,USD,2022-08-06,"2022-08-03, 20:25:00","ACME(XX0000000001) Split 1.5 for 3 (ACME, ACME INC, XX0000000001)","10",0,0,0,',
        'Corporate Actions,Data,Stocks,USD,2022-09-06,"2022-09-03, 20:25:00","BETA(XX0000000002) CUSIP/ISIN Change to (XX0000000003) (BETA, BETA INC, XX0000000003)","0",0,0,0,',
        'Corporate Actions,Data,Stocks,USD,2022-10-06,"2022-10-03, 20:25:00","GAMMA(unknown) Split 2 for 1 (GAMMA)","5",0,0,0,',
    ]})
    overrides = spark.createDataFrame([("OTHER", "XX0000000009")], "symbol string, isin string")
    got = statements.split_ratios(lines, overrides).orderBy("line_no").collect()
    assert [(r.symbol, r.isin, r.report_date, r.numerator, r.denominator) for r in got] == [
        ("ACME", "XX0000000001", date(2022, 6, 6), 5, 1),
        ("ACME", "XX0000000001", date(2022, 7, 6), 1, 10),
    ]
    assert [r.code for r in statements.split_ratios_issues(lines, overrides).collect()] == ["no_ratio"]
    assert [r.code for r in statements.action_identifiers_issues(lines).collect()] == ["no_isin"]
    swapped = spark.createDataFrame([("ACME", "XX0000000009")], "symbol string, isin string")
    assert {r.isin for r in statements.split_ratios(lines, swapped).collect()} == {"XX0000000009"}


EXPORT = (
    "row_id bigint, account_id string, file_id bigint, line_no int, lang string, exported_at timestamp_ntz, "
    "trade_date string, trade_time string, product string, isin string, reference string, venue string, "
    "quantity bigint, price string, price_currency string, local_value string, local_currency string, "
    "value_eur string, fx_rate string, fee string, fee_currency string, total_eur string, order_id string"
)


def _export(spark, rows):
    """Export rows from (date, time, product, isin, quantity, price, currency, fee, order id); made up for the test."""
    full = []
    for i, (d, t, product, isin, q, p, cur, fee, oid) in enumerate(rows, start=1):
        full.append((
            i, "DG000000001", 1, len(rows) + 2 - i, "en", datetime(2022, 1, 1), d, t, product, isin, "XET", None,
            q, p, cur, None, cur, None, None, fee, "EUR" if fee else None, None, oid,
        ))
    return spark.createDataFrame(full, EXPORT)


def test_export_rows_to_ledger(spark):
    rows = _export(spark, [
        ("03-03-2021", "10:00", "ACME", "XX0000000001", -2, "12.5", "USD", "-1.5", "o2"),
        ("02-03-2021", "10:00", "ACME", "XX0000000001", 5, "10", "USD", None, "o1"),
        (None, None, "CASH", None, 0, "0", "EUR", None, None),
        ("01-03-2021", "10:00", "ACME", "XX0000000001", 5, "0", "USD", None, None),
        ("01-03-2021", "10:00", "SKIPPED CORP", "XX0000000002", -5, "0", "USD", "-1", None),
    ])
    rules = spark.createDataFrame([(1, 2021, "SKIPPED")], "rule_id bigint, tax_year int, name_prefix string")
    reasons = {r.row_id: r.reason for r in degiro.drop_non_trades(rows).collect()}
    assert reasons == {1: None, 2: None, 3: "no_date", 4: "split_bookkeeping", 5: None}
    assert [(r.row_id, r.rule_id) for r in degiro.exclude_transfers(rows, rules).collect()] == [(5, 1)]
    led = degiro.normalize_degiro(rows, rules).orderBy("seq").collect()
    assert [(r.seq, r.quantity, r.price, r.fee, r.fee_currency) for r in led] == [
        (1, 5, Decimal(10), Decimal(0), "EUR"),
        (2, -2, Decimal("12.5"), Decimal("1.5"), "EUR"),
    ]
    assert led[0].ts == datetime(2021, 3, 2, 10, 0)


def test_validation_flags_positive_fee_and_unknown_currency(spark):
    rows = _export(spark, [
        ("03-03-2021", "10:00", "ACME", "XX0000000001", 5, "10", "GBP", "1", "o1"),
    ])
    rules = spark.createDataFrame([], "rule_id bigint, tax_year int, name_prefix string")
    rates = spark.createDataFrame([("USD", 2021, Decimal(20))], "currency string, year int, rate decimal(10,4)")
    codes = sorted(r.code for r in degiro.degiro_validation(rows, rules, rates).collect())
    assert codes == ["fee_positive", "unsupported_currency"]


def test_strategy_files(spark):
    files = spark.createDataFrame(
        [
            (1, "A1", "a.json", '{"2021": "fifo", "2022": "micol"}'),
            (2, "A2", "b.json", '{"2021": "lifo", '),
        ],
        "file_id bigint, account_id string, file_name string, content string",
    )
    accounts = spark.createDataFrame([("A1",), ("A2",), ("A3",)], "account_id string")
    got = sorted(tuple(r) for r in config.scan_strategies(files, accounts, 2024, "max_cost").collect())
    assert got == [("A1", 2021, "fifo"), ("A1", 2022, "micol"), ("A3", 2023, "fifo"), ("A3", 2024, "max_cost")]
    assert [r.code for r in config.scan_strategies_issues(files).collect()] == ["bad_schedule"]
    assert config.scan_strategies(files, accounts).filter(F.col("account_id") == "A2").count() == 0


def test_split_csv_round_trip(spark, tmp_path):
    from lotwise.plans import exports

    rows = spark.createDataFrame(
        [
            (7, 3, "ACME", "XX0000000001", date(2022, 6, 6), "USD", "ACME(XX0000000001) Split 5 for 1", 5, 1, datetime(2022, 6, 3, 20, 25)),
            (7, 4, "ACME", "XX0000000001", date(2022, 6, 6), "USD", "ACME(XX0000000001) Split 5 for 1", 5, 1, datetime(2022, 6, 3, 20, 25)),
            (8, 9, "BETA", "XX0000000002", date(2023, 1, 2), "USD", "BETA(XX0000000002) Split 1 for 10", 1, 10, None),
        ],
        "file_id bigint, line_no int, symbol string, isin string, report_date date, currency string, "
        "description string, numerator bigint, denominator bigint, ts timestamp_ntz",
    )
    back = exports.export_splits(rows, str(tmp_path))
    assert sorted(tuple(r) for r in back.collect()) == [
        (7, 3, "ACME", "XX0000000001", date(2022, 6, 6), 5, 1),
        (7, 4, "ACME", "XX0000000001", date(2022, 6, 6), 5, 1),
        (8, 9, "BETA", "XX0000000002", date(2023, 1, 2), 1, 10),
    ]
    loaded = config.scan_splits(config.read_split_csv(spark, f"{tmp_path}/splits"))
    assert sorted((r.symbol, r.numerator, r.denominator) for r in loaded.collect()) == [
        ("ACME", 5, 1), ("ACME", 5, 1), ("BETA", 1, 10),
    ]


def test_csv_fields_of_any_length_and_with_inner_quotes(spark):
    long, quotes = "x" * 100_000, '""' * 50_000
    lines = [(1, f'a,"{long}",b'), (2, f'"{quotes}",b'), (3, 'O"Neil,"say ""hi"", you",,"'), (4, "")]
    rows = spark.createDataFrame(lines, "id int, line string").select("id", csv_fields(F.col("line")).alias("f")).collect()
    got = {r.id: r.f for r in rows}
    assert got[1] == ["a", long, "b"] and got[2] == ['"' * 50_000, "b"]
    assert got[3] == ['O"Neil', 'say "hi", you', "", '"'] and got[4] == [""]


def test_schedules_hold_distinct_years_and_strings(spark):
    texts = ['{"2021": "fifo", "2022": "LIFO"}', '{"2021": 5}', '{"2021": "fifo", "2021": "lifo"}', "{}", '{"x": "fifo"}', "[1]", '{"2021": null}', None]
    files = spark.createDataFrame([(i, f"A{i}", t) for i, t in enumerate(texts)], "file_id bigint, account_id string, content string")
    got = config.scan_strategies(files, files.select("account_id")).orderBy("year").collect()
    assert [(r.account_id, r.year, r.strategy) for r in got] == [("A0", 2021, "fifo"), ("A0", 2022, "LIFO")]
    assert {r.ref for r in config.scan_strategies_issues(files).collect()} == {1, 2, 4, 5, 6, 7}


def test_action_symbols_lose_any_outer_white_space_and_missing_text_is_an_issue(spark):
    header = "Corporate Actions,Header,Asset Category,Currency,Report Date,Date/Time,Description,Quantity"
    row = 'Corporate Actions,Data,Stocks,USD,2022-01-03,"2022-01-03, 20:25:00",{},1'
    lines = _lines(spark, {1: [header, row.format("\tACME \t(US0000000001) Split 2 for 1"), row.format("ACME Split 2 for 1")]})
    overrides = spark.createDataFrame([], "symbol string, isin string")
    assert [(r.symbol, r.isin) for r in statements.action_identifiers(lines, overrides).collect()] == [("ACME", "US0000000001")]
    assert [r.ref for r in statements.action_identifiers_issues(lines).collect()] == [3]


def test_dividends_follow_the_header_before_them(spark, monkeypatch):
    monkeypatch.setattr(dividends, "PART_LINES", 2)
    lines = _lines(spark, {1: [
        "Dividends,Data,USD,2021-05-03,EARLY Cash Dividend USD 1,9",
        "Dividends,Header,Currency,Date,Description,Amount",
        "Dividends,Data,USD,2021-05-03,ACME(US0000000001) Cash Dividend USD 0.1 per Share,10.5",
        'Dividends,Data,USD,2021-08-03,ACME Cash Dividend USD 0.1,"1,000"',
        "Dividends,Data,Total,,,1010.5",
        "Dividends,Header,Date,Amount,Currency,Description",
        "Dividends,Data,2021-09-03,-10.5,USD,ACME (corrected)",
        "Dividends,Data,2022-09-03,7,CHF,OTHER Cash Dividend",
        "Dividends,Data,2022-09-31,7,CHF,OTHER Cash Dividend",
        "Dividends,Data,2022-09-03,7,CHF",
    ]})
    rates = spark.createDataFrame([("USD", 2021, Decimal("20.5"))], "currency string, year int, rate decimal(10,4)")
    rows = dividends.dividend_rows(lines)
    got = dividends.dividend_income(rows, rates).orderBy("symbol").collect()
    assert [tuple(r)[1:] for r in got] == [("ACME", 2021, "USD", 1000, 20500), ("OTHER", 2022, "CHF", 7, None)]
    assert sorted(r.ref for r in dividends.dividend_issues(rows).collect()) == [1, 5, 9, 10]


def test_prefixes_find_the_first_name_in_export_order(spark):
    names = [("A", "I1", "ALPHA ONE", 2, 5), ("A", "I2", "ALPHA", 2, 4), ("A", "I3", "ALP", 3, 1), ("B", "I4", "beta", 1, 1)]
    ledger = spark.createDataFrame(names, "account_id string, instrument_id string, instrument_name string, file_id bigint, line_no int")
    got = {(r.account_id, r.prefix): r.instrument_id for r in instrument_by_prefix(ledger, ["ALPHA", "ALP", "ALPHA ONE", "b"]).collect()}
    assert got == {
        ("A", "ALPHA"): "I2", ("A", "ALP"): "I2", ("A", "ALPHA ONE"): "I1", ("A", "b"): None,
        ("B", "ALPHA"): None, ("B", "ALP"): None, ("B", "ALPHA ONE"): None, ("B", "b"): "I4",
    }


def test_statement_trades_are_typed_once_for_all_their_readers(spark):
    # Made-up statement lines.
    texts = ["Trades,Header,DataDiscriminator,Asset Category,Currency,Symbol,Date/Time,Quantity,T. Price,Comm/Fee",
             'Trades,Data,Order,Stocks,USD,ABC,"2021-02-03, 04:05:06","1,200",2.5,-1', "Trades,Data,Order,Stocks,USD,ABC,2021-02-30,1,2,"]
    lines = spark.createDataFrame([(i, "U1", 1, i, text) for i, text in enumerate(texts, 1)], "line_id bigint, account_id string, file_id bigint, line_no int, line string")
    typed = statements.typed_statement_trades(statements.parse_once(lines))
    assert statements.typed_statement_trades(lines) is typed
    assert "Join" not in typed._jdf.queryExecution().optimizedPlan().toString()
    got = typed.orderBy("line_no").select(F.col("ts").cast("string"), F.col("quantity").cast("int"), F.col("fee").cast("int")).collect()
    assert [tuple(r) for r in got] == [("2021-02-03 04:05:06", 1200, -1), (None, 1, None)]
