"""The lot-matching replay: one ordered pass over each history, run on the executors.

Matching uses up quantity and, for the threshold strategies, depends on the path taken,
so no join or window expresses it. The ledger is hash-partitioned by history and sorted
by `seq` within partitions; `mapInArrow` then streams the batches through `replay_batches`,
which keeps only the open lots and open shorts of the current history in memory. A
history may span batches; its state carries over.

The replay emits one frame with a `kind` column:
  'match'     one row per lot match or short cover, with both sides' attributes;
  'unmatched' one row per sale that never got any match;
  'open'      one row per buy or sale with quantity still open at the end;
  'bep'       one row per ledger row with the moving average cost (when asked for);
  'bep_fail'  one row per history whose average cost divided by zero.
A history may also start from lots and shorts carried over from an earlier replay: rows with
`opening` true, first in order, which are taken in as they are. A buy whose fee an earlier match
has used comes without a fee.
Valuation, tax rules and totals stay in Catalyst.

This module imports nothing from the rest of the package, so its functions can be
shipped to Python workers by value.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from copy import copy
from datetime import date
from decimal import ROUND_HALF_EVEN, Context, Decimal

import pyarrow as pa

REPLAY_INPUT = (
    "scenario", "account_id", "instrument_id", "seq", "ts", "quantity", "price", "currency",
    "fee", "fee_currency", "multiplier", "split_ratio", "strategy",
)

REPLAY_SCHEMA = (
    "scenario string, account_id string, instrument_id string, kind string, "
    "sale_seq bigint, match_no int, buy_seq bigint, quantity bigint, is_short_cover boolean, "
    "strategy string, carries_buy_fee boolean, "
    "sale_ts timestamp_ntz, sale_price decimal(18,6), sale_currency string, sale_fee decimal(18,6), "
    "sale_fee_currency string, sale_bep decimal(38,18), sale_quantity bigint, "
    "buy_ts timestamp_ntz, buy_price decimal(18,6), buy_currency string, buy_fee decimal(18,6), "
    "buy_fee_currency string, buy_split_ratio decimal(38,18), multiplier int, "
    "seq bigint, side string, ts timestamp_ntz, remaining_quantity bigint, price decimal(18,6), "
    "bep decimal(38,18)"
)

_ARROW_TYPES = {
    "scenario": pa.string(), "account_id": pa.string(), "instrument_id": pa.string(), "kind": pa.string(),
    "sale_seq": pa.int64(), "match_no": pa.int32(), "buy_seq": pa.int64(), "quantity": pa.int64(),
    "is_short_cover": pa.bool_(), "strategy": pa.string(), "carries_buy_fee": pa.bool_(),
    "sale_ts": pa.timestamp("us"), "sale_price": pa.decimal128(18, 6), "sale_currency": pa.string(),
    "sale_fee": pa.decimal128(18, 6), "sale_fee_currency": pa.string(), "sale_bep": pa.decimal128(38, 18),
    "sale_quantity": pa.int64(),
    "buy_ts": pa.timestamp("us"), "buy_price": pa.decimal128(18, 6), "buy_currency": pa.string(),
    "buy_fee": pa.decimal128(18, 6), "buy_fee_currency": pa.string(), "buy_split_ratio": pa.decimal128(38, 18),
    "multiplier": pa.int32(), "seq": pa.int64(), "side": pa.string(), "ts": pa.timestamp("us"),
    "remaining_quantity": pa.int64(), "price": pa.decimal128(18, 6), "bep": pa.decimal128(38, 18),
}
_OUT_SCHEMA = pa.schema(list(_ARROW_TYPES.items()))

# Price tiers of the threshold strategies: (factor if the gap is under 20 days, under 75
# days, at any gap). 'max_cost' prefers a dearer older lot, the others a cheaper one.
TIERS = {
    "max_cost": ("above", Decimal("1.02"), Decimal("1.08"), Decimal("1.15")),
    "min_cost": ("below", Decimal("0.97"), Decimal("0.90"), Decimal("0.75")),
    "micol": ("below", Decimal("0.97"), Decimal("0.75"), Decimal("0.085")),
}
DAY_US = 86_400_000_000
_CTX = Context(prec=60)
_BEP_PLACES = Decimal(1).scaleb(-18)
_BEP_LIMIT = Decimal(10) ** 19
_FLUSH_ROWS = 8192


class _Row:
    __slots__ = ("seq", "ts", "qty", "price", "currency", "fee", "fee_currency", "mult", "ratio",
                 "strategy", "remaining", "fee_free", "bep", "matches", "matched")

    def __init__(self, seq, ts, qty, price, currency, fee, fee_currency, mult, ratio, strategy):
        self.seq, self.ts, self.qty, self.price = seq, ts, qty, price
        self.currency, self.fee, self.fee_currency = currency, fee, fee_currency
        self.mult, self.ratio, self.strategy = mult, ratio, strategy
        self.remaining = qty if qty > 0 else -qty
        self.fee_free = fee is not None
        self.bep = None
        self.matches = 0
        self.matched = False

    def copy(self):
        # Far quicker than `copy.copy`, which goes through pickling for objects with slots.
        other = _Row(self.seq, self.ts, self.qty, self.price, self.currency, self.fee, self.fee_currency, self.mult, self.ratio, self.strategy)
        other.remaining, other.fee_free, other.bep = self.remaining, self.fee_free, self.bep
        other.matches, other.matched = self.matches, self.matched
        return other


class _PriceTree:
    """Finds the newest lot before a place whose price passes a limit, in logarithmic steps.

    Every node has the best price of the places below it. Prices are whole millionths, turned
    negative where a cheaper lot is better, so the best is always the highest.
    """

    NONE = float("-inf")

    def __init__(self, sign, lots):
        self.sign = sign
        # One place more than needed, so a search can start behind the last lot.
        self.size = 1 << max(2, (2 * len(lots)).bit_length())
        self.best = [self.NONE] * (2 * self.size)
        self.best[self.size : self.size + len(lots)] = [self.NONE if lot is None else self.price(lot) for lot in lots]
        for i in range(self.size - 1, 0, -1):
            self.best[i] = max(self.best[2 * i], self.best[2 * i + 1])

    def price(self, lot):
        return self.sign * int(lot.price.scaleb(6, _CTX))

    def put(self, place, lot):
        i = place + self.size
        self.best[i] = self.NONE if lot is None else self.price(lot)
        while i > 1:
            i >>= 1
            best = max(self.best[2 * i], self.best[2 * i + 1])
            if self.best[i] == best:
                break
            self.best[i] = best

    def newest(self, before, limit):
        """The last place under `before` with a price above `limit`, or -1."""
        i = before + self.size
        while True:
            while not i & 1:
                i >>= 1
            if i == 1:
                return -1
            i -= 1
            if self.best[i] > limit:
                while i < self.size:
                    i = 2 * i + 1
                    if not self.best[i] > limit:
                        i -= 1
                return i - self.size


class _Lots:
    """Open lots in order of time. Used-up ones leave an empty place until the next clean-up."""

    def __init__(self, rows=()):
        self.rows = list(rows)
        self.times = [row.ts for row in self.rows]
        self.used = 0
        self.head = 0
        self.trees = {}

    def __iter__(self):
        return (row for row in self.rows if row is not None)

    def add(self, row):
        if self.used > 8 and self.used * 2 > len(self.rows):
            self.__init__(self)
        self.rows.append(row)
        self.times.append(row.ts)
        for sign, tree in list(self.trees.items()):
            if len(self.rows) < tree.size:
                tree.put(len(self.rows) - 1, row)
            else:
                del self.trees[sign]

    def drop(self, place):
        self.rows[place] = None
        self.used += 1
        for tree in self.trees.values():
            tree.put(place, None)
        while self.rows and self.rows[-1] is None:
            self.rows.pop()
            self.times.pop()
            self.used -= 1
        self.head = min(self.head, len(self.rows))

    def oldest(self, ts):
        """The place of the oldest lot, if it is from before `ts`."""
        while self.head < len(self.rows) and self.rows[self.head] is None:
            self.head += 1
        return self.head if self.head < len(self.rows) and self.times[self.head] < ts else None

    def newest(self, ts):
        """The place of the newest lot from before `ts`."""
        place = len(self.rows) - 1
        if place >= 0 and self.times[place] >= ts:
            place = bisect_left(self.times, ts) - 1
        while place >= 0 and self.rows[place] is None:
            place -= 1
        return place if place >= 0 else None

    def by_price(self, ts, tiers):
        """The lot that a walk from the newest to older ones ends at.

        The walk moves to an older lot when its price passes the current one's times a factor,
        which depends on the days between them. So the next stop is the newest older lot past a
        tier's limit, unless it lies too far back for that tier; older ones lie further still.
        """
        place = self.newest(ts)
        if place is None:
            return None
        direction, *factors = tiers
        sign = 1 if direction == "above" else -1
        if sign not in self.trees:
            self.trees[sign] = _PriceTree(sign, self.rows)
        tree = self.trees[sign]
        while True:
            price, older = tree.best[place + tree.size], -1
            for days, factor in zip((20, 75, None), factors):
                above, below = factor.as_integer_ratio()
                found = tree.newest(place, price * above // below)
                if found > older and (days is None or self.times[place] - self.times[found] < days * DAY_US):
                    older = found
            if older < 0:
                return place
            place = older


class _History:
    """Open lots, open shorts and average cost of one history during the replay."""

    def __init__(self, key, oversell, hold=False, average=True, tiers=TIERS, divisions=False):
        self.key = key
        self.tiers = tiers
        self.average = average
        self.averaged = average or divisions
        self.oversell = oversell
        # A held history is not matched: its sales stay unmatched and every trade open.
        self.hold = hold
        self.lots = _Lots()
        self.shorts = deque()
        self.q = 0
        self.c = Decimal(0)
        self.bep_failed_at = None

    # --- average cost -------------------------------------------------------------------
    def _average(self, row):
        if self.bep_failed_at is not None:
            return
        if not self.average:
            # The divisor alone tells whether the average exists.
            if row.qty >= 0:
                self.q += row.qty
            if self.q == 0:
                self.bep_failed_at = row
            elif row.qty < 0:
                self.q += row.qty
            return
        if row.qty >= 0:
            self.c = _CTX.add(self.c, _CTX.multiply(Decimal(row.qty), row.price))
            self.q += row.qty
            if self.q == 0:
                self.bep_failed_at = row
                return
            row.bep = _CTX.divide(self.c, Decimal(self.q))
        else:
            if self.q == 0:
                self.bep_failed_at = row
                return
            row.bep = _CTX.divide(self.c, Decimal(self.q))
            self.c = _CTX.add(self.c, _CTX.multiply(Decimal(row.qty), row.bep))
            self.q += row.qty

    # --- lot choice ---------------------------------------------------------------------
    def _pick(self, sale, strategy):
        if strategy == "fifo":
            return self.lots.oldest(sale.ts)
        if strategy == "lifo":
            return self.lots.newest(sale.ts)
        return self.lots.by_price(sale.ts, self.tiers[strategy])

    # --- events -------------------------------------------------------------------------
    def open(self, row):
        """Take in a lot or short carried over."""
        if row.qty >= 0:
            self.lots.add(row)
        else:
            row.matched = True
            self.shorts.append(row)

    def buy(self, row, out):
        if self.hold:
            self.lots.add(row)
            return
        if self.averaged:
            self._average(row)
        while row.remaining > 0 and self.shorts:
            short = self.shorts[0]
            qty = min(row.remaining, short.remaining)
            short.matches += 1
            short.matched = True
            out.match(self, short, row, qty, short.matches, True, short.strategy)
            row.remaining -= qty
            short.remaining -= qty
            if short.remaining == 0:
                self.shorts.popleft()
        if row.remaining > 0:
            self.lots.add(row)

    def sell(self, row, out):
        if self.hold:
            self.shorts.append(row)
            return
        if self.averaged:
            self._average(row)
        need = row.remaining
        if self.oversell == "discard":
            held = sum(lot.remaining for lot in self.lots if lot.ts < row.ts)
            if held < need:
                self.lots = _Lots(lot for lot in self.lots if lot.ts >= row.ts)
                self.shorts.append(row)
                return
        while need > 0:
            place = self._pick(row, row.strategy)
            if place is None:
                break
            lot = self.lots.rows[place]
            qty = min(need, lot.remaining)
            row.matches += 1
            row.matched = True
            out.match(self, row, lot, qty, row.matches, False, row.strategy)
            lot.remaining -= qty
            need -= qty
            if lot.remaining == 0:
                self.lots.drop(place)
        row.remaining = need
        if need > 0:
            self.shorts.append(row)

    def add(self, row, out):
        if row.qty >= 0:
            self.buy(row, out)
        else:
            self.sell(row, out)

    def fork(self, scenario):
        """An independent copy of the current state for another scenario."""
        other = copy(self)
        other.key = (scenario, *self.key[1:])
        other.lots = _Lots(lot.copy() for lot in self.lots)
        other.shorts = deque(short.copy() for short in self.shorts)
        return other

    def finish(self, out):
        for lot in self.lots:
            if lot.remaining > 0:
                out.open(self, lot, "long", lot.remaining)
        for short in self.shorts:
            if not short.matched:
                out.unmatched(self, short)
            out.open(self, short, "short", -short.remaining)
        if self.bep_failed_at is not None:
            out.bep_fail(self)


class _Comparison:
    """One history under each of several strategies for the sales of one year.

    The strategies share the replay up to that year and then go on from copies of its state.
    Only matches made in the year are emitted, and its sales that never got any. Of later
    trades just buys that cover shorts matter: they tell which sales those are. Shorts are covered
    oldest first, so later sales change nothing about them.
    """

    def __init__(self, shared, start, end, strategies):
        self.key, self.shared = shared.key, shared
        self.start, self.end, self.strategies = start, end, strategies
        self.forks = []

    def add(self, row, out):
        if self.shared.hold:
            return
        if row.ts < self.start:
            self.shared.add(row, _SILENT)
            return
        if not self.forks:
            self.forks = [self.shared.fork(s) for s in self.strategies]
        for fork in self.forks:
            if row.ts < self.end:
                own = row.copy()
                own.strategy = fork.key[0] if row.qty < 0 else None
                fork.add(own, out)
            elif row.qty >= 0 and fork.shorts:
                fork.buy(row.copy(), _SILENT)

    def finish(self, out):
        for fork in self.forks:
            for short in fork.shorts:
                if not short.matched and self.start <= short.ts < self.end:
                    out.unmatched(fork, short)


# Empty runs of output fields, by position in _ARROW_TYPES: 4-24 hold the match and sale
# fields, 18-23 the buy side, 25-30 the per-row fields.
_NO_MATCH = (None,) * 21
_NO_BUY = (None,) * 6
_NO_ROW = (None,) * 6


class _Output:
    """Output rows as tuples in the column order of _ARROW_TYPES, turned into Arrow batches."""

    def __init__(self, want_bep):
        self.want_bep = want_bep
        self.rows = []
        self.n = 0

    @staticmethod
    def _bep(value):
        # A price beyond the column's range has no value, which fails its own history alone.
        if value is None or abs(value) >= _BEP_LIMIT:
            return None
        return value.quantize(_BEP_PLACES, rounding=ROUND_HALF_EVEN, context=_CTX)

    def match(self, hist, sale, buy, qty, match_no, cover, strategy):
        carries = buy.fee_free
        buy.fee_free = False
        self.rows.append((
            *hist.key, "match", sale.seq, match_no, buy.seq, qty, cover, strategy, carries,
            sale.ts, sale.price, sale.currency, sale.fee, sale.fee_currency, self._bep(sale.bep), sale.qty,
            buy.ts, buy.price, buy.currency, buy.fee, buy.fee_currency, buy.ratio, sale.mult,
            *_NO_ROW,
        ))
        self.n += 1

    def unmatched(self, hist, sale):
        self.rows.append((
            *hist.key, "unmatched", sale.seq, None, None, None, None, sale.strategy, None,
            sale.ts, sale.price, sale.currency, sale.fee, sale.fee_currency, self._bep(sale.bep), sale.qty,
            *_NO_BUY, sale.mult, *_NO_ROW,
        ))
        self.n += 1

    def open(self, hist, row, side, remaining):
        self.rows.append((*hist.key, "open", *_NO_MATCH, row.seq, side, row.ts, remaining, row.price, None))
        self.n += 1

    def bep_row(self, hist, row, failed):
        bep = None if failed else self._bep(row.bep)
        self.rows.append((*hist.key, "bep", *_NO_MATCH, row.seq, None, None, None, None, bep))
        self.n += 1

    def bep_fail(self, hist):
        self.rows.append((*hist.key, "bep_fail", *_NO_MATCH, hist.bep_failed_at.seq, None, hist.bep_failed_at.ts, None, None, None))
        self.n += 1

    def take(self):
        columns = list(zip(*self.rows))
        arrays = []
        for values, typ in zip(columns, _ARROW_TYPES.values()):
            if pa.types.is_timestamp(typ):
                arrays.append(pa.array(values, pa.int64()).cast(typ))
            else:
                arrays.append(pa.array(values, typ))
        batch = pa.RecordBatch.from_arrays(arrays, schema=_OUT_SCHEMA)
        self.rows = []
        self.n = 0
        return batch


class _Silent:
    """Takes matches without emitting them."""

    @staticmethod
    def match(hist, sale, buy, qty, match_no, cover, strategy):
        buy.fee_free = False


_SILENT = _Silent()


def _year_start(year):
    return (date(year, 1, 1) - date(1970, 1, 1)).days * DAY_US


def _values(column):
    """The values of an Arrow column as a list, nulls as None.

    `to_pylist` makes an Arrow object of every value on the way, which takes as long as the matching
    itself. Columns with few different values convert only these.
    """
    if pa.types.is_string(column.type) or pa.types.is_decimal(column.type):
        coded = column.dictionary_encode()
        values = [*coded.dictionary.to_pylist(), None]
        return [values[i] for i in coded.indices.fill_null(-1).to_numpy().tolist()]
    return column.to_pylist() if column.null_count else column.to_numpy(zero_copy_only=False).tolist()


def replay_batches(batches, oversell="match", want_bep=False, average=True, tiers=TIERS, compare=None, divisions=False):
    """Replay sorted ledger batches; yields Arrow batches of REPLAY_SCHEMA.

    Without `average` no average cost is kept, so `sale_bep` is null. Histories in which it would
    divide by zero are then found with `divisions` only.
    `compare` is (year, strategies): the matches of that year under each strategy, which is
    also their scenario.
    """
    out = _Output(want_bep)
    hist = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        cols = {name: batch.column(name) for name in REPLAY_INPUT}
        ts = _values(cols["ts"].cast(pa.int64()))
        scen, acc, ins = (_values(cols[c]) for c in ("scenario", "account_id", "instrument_id"))
        hold = _values(batch.column("hold")) if "hold" in batch.schema.names else [False] * batch.num_rows
        opening = _values(batch.column("opening")) if "opening" in batch.schema.names else [False] * batch.num_rows
        seq, qty, price = (_values(cols[c]) for c in ("seq", "quantity", "price"))
        cur, fee, feec = (_values(cols[c]) for c in ("currency", "fee", "fee_currency"))
        mult, ratio, strat = (_values(cols[c]) for c in ("multiplier", "split_ratio", "strategy"))
        for i in range(batch.num_rows):
            key = (scen[i], acc[i], ins[i])
            if hist is None or key != hist.key:
                if hist is not None:
                    hist.finish(out)
                hist = _History(key, oversell, bool(hold[i]), average, tiers, divisions)
                if compare is not None:
                    hist = _Comparison(hist, _year_start(compare[0]), _year_start(compare[0] + 1), compare[1])
            row = _Row(seq[i], ts[i], qty[i], price[i], cur[i], fee[i], feec[i], mult[i], ratio[i], strat[i])
            if opening[i]:
                hist.open(row)
                continue
            hist.add(row, out)
            if want_bep:
                out.bep_row(hist, row, hist.bep_failed_at is not None)
            if out.n >= _FLUSH_ROWS:
                yield out.take()
    if hist is not None:
        hist.finish(out)
    if out.n:
        yield out.take()
