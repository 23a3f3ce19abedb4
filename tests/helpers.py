"""Builders of small ledgers for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

PREPARED_SCHEMA = (
    "scenario string, account_id string, instrument_id string, seq bigint, ts timestamp_ntz, quantity bigint, "
    "price decimal(18,6), currency string, fee decimal(18,6), fee_currency string, multiplier int, "
    "split_ratio decimal(38,18), strategy string"
)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def prepared(spark, trades, strategy="fifo", fee="0", currency="USD", multiplier=1, instrument="XX0000000001"):
    """A prepared ledger from (time, quantity, price) tuples in order; sales get `strategy`."""
    rows = []
    for i, (t, q, p) in enumerate(trades, start=1):
        rows.append((
            "", "A1", instrument, i, ts(t), q, Decimal(str(p)), currency, Decimal(fee), currency, multiplier,
            Decimal(1), strategy if q < 0 else None,
        ))
    return spark.createDataFrame(rows, PREPARED_SCHEMA)


def matches_of(replayed):
    rows = replayed.filter(F.col("kind") == "match").orderBy("sale_seq", "match_no").collect()
    return [(r.sale_seq, r.match_no, r.buy_seq, r.quantity, r.is_short_cover) for r in rows]


def open_of(replayed):
    rows = replayed.filter(F.col("kind") == "open").orderBy("seq").collect()
    return [(r.seq, r.side, r.remaining_quantity) for r in rows]
