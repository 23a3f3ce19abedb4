"""Strategy resolution and the distributed lot-matching replay.

`resolve_strategy` is relational: each sale gets its year's strategy from the account's
schedule through size-checked joins on the account. `replay` hash-partitions the ledger by
history, sorts each partition by `seq` and streams it through the Arrow fold in
`lotwise.operators.replay`. Projections of the replay give the match, open-lot and fee tables.
"""

from __future__ import annotations

import sys
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import HISTORY, STRATEGIES
from lotwise.functions import dimension
from lotwise.issues import issue_rows
from lotwise.operators import replay as _replay_module
from lotwise.operators.replay import REPLAY_INPUT, REPLAY_SCHEMA, TIERS, replay_batches

# Ship the fold by value so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[_replay_module.__name__])

MATCH_COLUMNS = ("account_id", "instrument_id", "sale_seq", "match_no", "buy_seq", "quantity", "is_short_cover")


def _scenario_keys(df: DataFrame) -> list[str]:
    return ["scenario"] if "scenario" in df.columns else []


def _schedule_dims(schedule: DataFrame) -> tuple[list[str], DataFrame, DataFrame]:
    acct = ["account_id", *_scenario_keys(schedule)]
    bounds = dimension(schedule.groupBy(*acct).agg(F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    entries = dimension(schedule.select(*acct, F.col("year").alias("_year"), F.col("strategy").alias("scheduled")))
    return acct, bounds, entries


def _with_year_strategy(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """`df` (with a `_year` column, null for buys) joined to its account's schedule.

    Adds `_strategy` (the strategy, FIFO before the first scheduled year), `_default` and
    `_error` (after the last year, in a gap, no schedule, or an unknown name).
    """
    acct, bounds, entries = _schedule_dims(schedule)
    joined = df.join(bounds, acct, "left").join(entries, [*acct, "_year"], "left")
    known = F.col("scheduled").isin(*STRATEGIES)
    before = F.col("_year") < F.col("first_year")
    error = F.col("first_year").isNull() | (F.col("_year") > F.col("last_year")) | (~before & (F.col("scheduled").isNull() | ~known))
    return joined.withColumns({
        "_strategy": F.when(before, F.lit("fifo")).when(~error, F.col("scheduled")),
        "_default": F.coalesce(before, F.lit(False)),
        "_error": F.coalesce(error, F.lit(True)),
    })


def resolve_strategy(ledger: DataFrame, schedule: DataFrame) -> DataFrame:
    """The ledger with `strategy`, `is_default` and `strategy_error` on every sale row.

    A sale takes its year's strategy; before the account's first scheduled year it takes
    FIFO (`is_default`). After the last year, in a gap, with no schedule at all or with an
    unknown name the strategy is null and `strategy_error` true. Buy rows get nulls.

    When both frames have a `scenario` column, schedules apply per scenario.
    """
    sale = F.col("quantity") < 0
    joined = _with_year_strategy(ledger.withColumn("_year", F.when(sale, F.year("ts"))), schedule)
    return joined.select(
        *ledger.columns,
        F.when(sale, F.col("_strategy")).alias("strategy"),
        F.when(sale, F.col("_default")).alias("is_default"),
        F.when(sale, F.col("_error")).alias("strategy_error"),
    )


def failing_histories(ledger: DataFrame, schedule: DataFrame, scenarios: list[str]) -> DataFrame:
    """(scenario, history) pairs with a sale whose strategy is in error, and the year of the first as `since`.

    Decided on the distinct sale years of each history, so the ledger is reduced by a
    partial aggregate before anything is shuffled.
    """
    years = ledger.filter(F.col("quantity") < 0).select(*HISTORY, F.year("ts").alias("_year")).distinct()
    years = years.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))
    failing = _with_year_strategy(years, schedule).filter(F.col("_error"))
    return failing.groupBy("scenario", *HISTORY).agg(F.min("_year").alias("since"))


def strategy_issues(resolved: DataFrame, ref: str) -> DataFrame:
    bad = resolved.filter(F.col("strategy_error"))
    return issue_rows(bad, "strategy", ref, "strategy_error", "error", "account_id", "instrument_id")


def replay(
    prepared: DataFrame,
    oversell: str = "match",
    want_bep: bool = False,
    average: bool = True,
    divisions: bool = False,
    tiers: dict[str, tuple] = TIERS,
    compare_year: int | None = None,
) -> DataFrame:
    """Run the matching fold over a prepared ledger.

    `prepared` has the split-adjusted ledger columns and a per-sale `strategy`; an optional
    `scenario` column runs several independent replays of the same history side by side.
    `oversell` is 'match' (a sale larger than the holding matches what is held and shorts
    the excess) or 'discard' (every eligible lot is used up and lost, the whole sale goes
    short). An optional boolean `hold` column, true on every row of a history, keeps that
    history unmatched: each sale is reported unmatched and every trade stays open.
    An optional boolean `opening` column marks lots and shorts carried over from an earlier replay
    (see `operators.closing`); they come first in `seq`.
    `average` keeps each history's average cost, which break-even valuation needs. `divisions` only
    finds the histories in which it would divide by zero, for which quantities suffice.
    `tiers` are the price tiers of the cost-aware strategies, in the form of `replay.TIERS`.
    With `compare_year` the result has only the matches and unmatched sales of that year, under
    each strategy in turn, named in `scenario`. Earlier years are replayed once for all of them.
    It can't be combined with average costs.
    Returns frames of `lotwise.operators.replay.REPLAY_SCHEMA`.
    """
    if oversell not in ("match", "discard"):
        raise ValueError(f"oversell must be 'match' or 'discard', not {oversell!r}")
    if compare_year is not None and (want_bep or average or divisions):
        raise ValueError("a comparison of strategies keeps no average costs")
    df = prepared
    if "scenario" not in df.columns:
        df = df.withColumn("scenario", F.lit(""))
    if "split_ratio" not in df.columns:
        df = df.withColumn("split_ratio", F.lit(1).cast("decimal(38,18)"))
    keys = ["scenario", *HISTORY]
    # The fold is CPU-bound Python, so its stage keeps the configured number of shuffle
    # partitions (and at least one per core) instead of letting adaptive execution merge
    # them down to a few large ones.
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    cols = [*REPLAY_INPUT, *(c for c in ("hold", "opening") if c in df.columns)]
    ordered = (
        df.select(*cols)
        .repartition(parts, *keys)
        .sortWithinPartitions(*keys, "seq")
    )
    compare = None if compare_year is None else (compare_year, STRATEGIES)
    fold = partial(replay_batches, oversell=oversell, want_bep=want_bep, average=average or want_bep, divisions=divisions, tiers=tiers, compare=compare)
    return ordered.mapInArrow(fold, REPLAY_SCHEMA)


def with_constant_strategy(adjusted: DataFrame, strategy: str) -> DataFrame:
    """Prepare a ledger in which every sale uses one strategy."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    return adjusted.withColumn("strategy", F.when(F.col("quantity") < 0, F.lit(strategy)))


def matches(replayed: DataFrame, with_strategy: bool = False) -> DataFrame:
    """Match rows of a replay, in the shape of the match tables."""
    cols = [*MATCH_COLUMNS, "strategy"] if with_strategy else list(MATCH_COLUMNS)
    return replayed.filter(F.col("kind") == "match").select(*cols)


def short_covers(replayed: DataFrame) -> DataFrame:
    """Short-cover matches with the covering buy's time."""
    return replayed.filter((F.col("kind") == "match") & F.col("is_short_cover")).select(
        *HISTORY, "sale_seq", "match_no", "buy_seq", "quantity", F.col("buy_ts").alias("cover_ts")
    )


def open_lots(replayed: DataFrame) -> DataFrame:
    """Quantity still open per ledger row: longs positive, shorts negative."""
    return replayed.filter(F.col("kind") == "open").select(
        *HISTORY, "seq", "side", "ts", "remaining_quantity", "price"
    )


def break_even_prices(replayed: DataFrame) -> DataFrame:
    """Moving average cost per ledger row (the replay must be run with `want_bep`)."""
    return replayed.filter(F.col("kind") == "bep").select(*HISTORY, "seq", "bep")


def bep_failures(replayed: DataFrame) -> DataFrame:
    """Histories whose moving average cost divided by zero, with the failing row's seq and time."""
    keys = ["scenario", *HISTORY]
    return replayed.filter(F.col("kind") == "bep_fail").select(*keys, "seq", "ts")


def buy_fee_attribution(replayed: DataFrame) -> DataFrame:
    """Each match with `carries_buy_fee` and the buy's fee on the one match that carries it."""
    return replayed.filter(F.col("kind") == "match").select(
        *HISTORY,
        "sale_seq",
        "match_no",
        "carries_buy_fee",
        F.when(F.col("carries_buy_fee"), F.col("buy_fee")).otherwise(F.lit(0)).cast("decimal(18,6)").alias("buy_fee"),
    )
