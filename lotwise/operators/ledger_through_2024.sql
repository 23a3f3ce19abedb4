-- Ledger rows before 1 January 2025.
SELECT account_id, instrument_id, seq, ts, quantity, price
FROM ({ledger}) AS ledger
WHERE ts < TIMESTAMP '2025-01-01 00:00:00'
