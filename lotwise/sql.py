"""Reference SQL (DuckDB dialect) stating what several queries return.

The statements sit beside the code they check, as .sql files over the raw tables
registered as views under their own names. Statements over the trade ledger use the
placeholder `{ledger}`, filled with the ledger statement; those over the strategy
schedules, the applicable splits and the restated trades use `{schedule}`,
`{applicable}` and `{restated}`.
"""

from __future__ import annotations

from pathlib import Path

from lotwise.operators.replay import TIERS

_ROOT = Path(__file__).parent

_FILES = {
    "scan_degiro_localized": "sources/export_file_languages.sql",
    "drop_non_trades": "sources/non_trade_rows.sql",
    "scan_degiro": "sources/typed_export_rows.sql",
    "exclude_transfers": "sources/transfer_rows.sql",
    "scan_splits": "sources/split_table.sql",
    "active_instruments": "operators/active_histories.sql",
    "instrument_names": "operators/history_names.sql",
    "net_position": "operators/net_position_by_prefix.sql",
    "ledger_as_of": "operators/ledger_through_2024.sql",
    "fx_convert": "operators/ledger_in_home_currency.sql",
    "applicable_splits": "operators/splits_after_first_trade.sql",
    "scan_strategies": "sources/strategy_schedules.sql",
    "resolve_strategy": "operators/sale_strategies.sql",
    "split_adjust": "operators/restated_trades.sql",
    "fractional_split_check": "operators/fractional_steps.sql",
    "split_coverage_check": "operators/split_coverage.sql",
    "instrument_by_prefix": "operators/first_by_prefix.sql",
    "match_fifo": "operators/fifo_matches.sql",
    "match_lifo": "operators/lifo_matches.sql",
}

_LEDGER_COLUMNS = (
    "account_id, instrument_id, seq, row_id, instrument_name, ts, quantity, price, currency, fee, fee_currency, multiplier"
)


def _read(rel: str) -> str:
    return (_ROOT / rel).read_text()


def ledger_sql() -> str:
    """The trade ledger of the exports, with the source file and line of each row."""
    return _read("sources/export_ledger.sql")


def _tier_choice(strategy: str) -> str:
    """The lot a price-tier strategy picks from the eligible lots `st.avail` (oldest first)."""
    direction, near, mid, far = TIERS[strategy]
    cmp = ">" if direction == "above" else "<"
    gap = "(abs(epoch_us(ch.ts) - epoch_us(cand.ts)) // 86400000000)"
    better = (
        f"({gap} < 20 AND cand.price {cmp} ch.price * {near}) OR ({gap} < 75 AND cand.price {cmp} ch.price * {mid})"
        f" OR cand.price {cmp} ch.price * {far}"
    )
    return f"list_reduce(list_reverse(st.avail), lambda ch, cand: CASE WHEN {better} THEN cand ELSE ch END)"


def _threshold_sql(strategy: str) -> str:
    """Reference SQL of one price-tier strategy, its tiers filled in from `TIERS`."""
    direction, near, mid, far = TIERS[strategy]
    return (
        _read("operators/threshold_matches.sql")
        .replace("{choose}", _tier_choice(strategy))
        .replace("{direction}", direction)
        .replace("{near}", str(near))
        .replace("{mid}", str(mid))
        .replace("{far}", str(far))
    )


def _scheduled_sql() -> str:
    """Reference SQL of the scheduled replay: each sale picks by its own strategy."""
    tiers = " ".join(f"WHEN '{s}' THEN {_tier_choice(s)}" for s in TIERS)
    choose = f"(CASE strategy WHEN 'fifo' THEN st.avail[1] WHEN 'lifo' THEN st.avail[-1] {tiers} END)"
    return _read("operators/scheduled_matches.sql").replace("{choose}", choose)


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL for every query that has a reference statement."""
    ledger = ledger_sql()
    schedule = _read("sources/strategy_schedules.sql")
    applicable = _read(_FILES["applicable_splits"])
    restated = _read(_FILES["split_adjust"])
    out = {
        name: _read(rel)
        .replace("{restated}", restated)
        .replace("{applicable}", applicable)
        .replace("{schedule}", schedule)
        .replace("{ledger}", ledger)
        for name, rel in _FILES.items()
    }
    resolved = out["resolve_strategy"]
    generated = {f"match_{strategy}": _threshold_sql(strategy) for strategy in TIERS}
    generated["match_scheduled"] = _scheduled_sql()
    # Projections of the scheduled replay.
    for name, rel in (
        ("match_short_covers", "operators/covering_buys.sql"),
        ("buy_fee_attribution", "operators/first_fee_match.sql"),
        ("open_lots", "operators/open_quantities.sql"),
    ):
        generated[name] = _read(rel).replace("{scheduled}", generated["match_scheduled"])
    for name, sql in generated.items():
        out[name] = (
            sql.replace("{resolved}", resolved)
            .replace("{restated}", restated)
            .replace("{applicable}", applicable)
            .replace("{ledger}", ledger)
        )
    out["normalize_degiro"] = f"SELECT {_LEDGER_COLUMNS} FROM ({ledger}) AS ledger"
    return out
