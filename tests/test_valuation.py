"""Valuation and per-sale gains on small histories, with rates made up for these tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from helpers import prepared
from lotwise.operators.matching import replay
from lotwise.operators.valuation import fx_convert_issues, sale_gains, value_matches

RATES = {2018: 20, 2019: 21, 2021: 24, 2022: 25, 2023: 19}


def rates(spark):
    return spark.createDataFrame([("USD", y, Decimal(r)) for y, r in RATES.items()], "currency string, year int, rate decimal(10,4)")


def gains(spark, trades, break_even=False, **options):
    valued = value_matches(replay(prepared(spark, trades, **options)), rates(spark), break_even=break_even)
    return {r.tax_year: r for r in sale_gains(valued).collect()}


def test_a_short_covered_over_two_years_deducts_its_fee_in_both(spark):
    trades = [("2022-04-01 09:00:00", -8, 30), ("2022-09-01 09:00:00", 3, 25), ("2023-02-01 09:00:00", 5, 20)]
    ledger = prepared(spark, trades).withColumn("fee", F.when(F.col("seq") == 1, 2).otherwise(0).cast("decimal(18,6)"))
    got = {r.tax_year: (r.income, r.cost, r.fees) for r in sale_gains(value_matches(replay(ledger), rates(spark))).collect()}
    assert got == {2022: (3 * 30 * 25, 3 * 25 * 25, 2 * 25), 2023: (5 * 30 * 25, 5 * 20 * 19, 2 * 25)}


def test_lots_held_over_three_years_are_left_out(spark):
    got = gains(spark, [("2018-02-10 09:00:00", 4, 10), ("2019-06-01 09:00:00", 6, 12), ("2021-03-01 09:00:00", -9, 20)])
    assert (got[2021].exempt_quantity, got[2021].income, got[2021].cost) == (4, 5 * 20 * 24, 5 * 12 * 21)


def test_the_holding_period_counts_whole_days(spark):
    # 1,096 days lie between the two dates; one minute less makes it 1,095.
    for sale, exempt in (("2022-03-10 11:59:00", False), ("2022-03-10 12:00:00", True)):
        replayed = replay(prepared(spark, [("2019-03-10 12:00:00", 1, 10), (sale, -1, 12)]))
        assert value_matches(replayed, rates(spark)).first().exempt is exempt


def test_held_days_are_rounded_down(spark):
    trades = [("2023-03-10 12:00:00", -1, 10), ("2023-03-10 13:00:00", 1, 9), ("2023-04-01 00:00:00", 1, 9), ("2023-04-02 12:00:00", -1, 9)]
    valued = value_matches(replay(prepared(spark, trades)), rates(spark)).orderBy("sale_seq")
    assert [r.held_days for r in valued.collect()] == [-1, 1]


def test_an_option_counts_a_hundred_times(spark):
    got = gains(spark, [("2022-05-02 09:00:00", 2, "1.5"), ("2022-05-04 09:00:00", -2, 4)], multiplier=100)
    assert (got[2022].income, got[2022].cost) == (20_000, 7_500)


def test_a_missing_rate_leaves_no_sum_and_is_named(spark):
    trades = [("2022-05-02 09:00:00", 2, 3), ("2022-05-04 09:00:00", -2, 4)]
    got = gains(spark, trades, currency="CHF")
    assert got[2022].income is None and got[2022].rate_missing
    issues = fx_convert_issues(prepared(spark, trades, currency="CHF"), rates(spark), "deg", "seq").orderBy("ref").collect()
    assert [(i.ref, i.code, i.detail, i.instrument_id) for i in issues] == [(n, "no_rate", "CHF 2022", "XX0000000001") for n in (1, 2)]


def test_an_unmatched_sale_gives_zeros_in_its_year(spark):
    got = gains(spark, [("2023-08-01 09:00:00", -6, 11)])
    assert (got[2023].income, got[2023].cost, got[2023].fees) == (0, 0, 0)


def test_a_very_high_average_cost_is_exact(spark):
    # One share at 100, three sold, three bought at 10^9: the one left costs 3 * 10^9 - 200 on average.
    trades = [("2022-05-02 09:00:00", 1, 100), ("2022-05-03 09:00:00", -3, 90), ("2022-05-04 09:00:00", 3, 10**9), ("2023-05-05 09:00:00", -1, 80)]
    assert gains(spark, trades, break_even=True)[2023].cost == (3 * 10**9 - 200) * 25


def test_an_average_cost_is_rounded_once(spark):
    trades = [("2022-05-02 09:00:00", 1, 1), ("2022-05-03 09:00:00", 2, 2), ("2022-05-04 09:00:00", -3, 5)]
    # 5 / 3 per share, 25 per unit of currency, over lots of 1 and 2 shares.
    assert gains(spark, trades, break_even=True)[2022].cost == Decimal("41.6666666667") + Decimal("83.3333333333")
