-- Short covers of the scheduled replay, with the covering buy's time.
WITH ledger AS ({ledger}), matches AS ({scheduled})
SELECT m.account_id, m.instrument_id, m.sale_seq, m.match_no, m.buy_seq, m.quantity, l.ts AS cover_ts
FROM matches m
JOIN ledger l ON l.account_id = m.account_id AND l.instrument_id = m.instrument_id AND l.seq = m.buy_seq
WHERE m.is_short_cover
