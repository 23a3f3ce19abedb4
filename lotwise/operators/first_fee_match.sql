-- The match that carries each buy's fee: the first to use the buy in replay order. A
-- cover is made when the buy itself is replayed, shorts oldest first; a lot match when
-- its sale is, in match order.
WITH ledger AS ({ledger}), matches AS ({scheduled}),
ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id, instrument_id, buy_seq
        ORDER BY CASE WHEN is_short_cover THEN buy_seq ELSE sale_seq END, sale_seq, match_no) = 1 AS carries_buy_fee
    FROM matches
)
SELECT o.account_id, o.instrument_id, o.sale_seq, o.match_no, o.carries_buy_fee,
       CASE WHEN o.carries_buy_fee THEN l.fee ELSE 0 END::DECIMAL(18,6) AS buy_fee
FROM ordered o
JOIN ledger l ON l.account_id = o.account_id AND l.instrument_id = o.instrument_id AND l.seq = o.buy_seq
