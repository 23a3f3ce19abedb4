-- Quantity left open per restated ledger row after the scheduled replay: buys less what
-- lots gave, sales (negative) less what they matched. Rows fully used give no row.
WITH ledger AS ({ledger}), matches AS ({scheduled}),
restated AS (SELECT * FROM ({restated})),
used AS (
    SELECT account_id, instrument_id, seq, sum(quantity) AS used FROM (
        SELECT account_id, instrument_id, buy_seq AS seq, quantity FROM matches
        UNION ALL
        SELECT account_id, instrument_id, sale_seq AS seq, quantity FROM matches
    ) GROUP BY ALL
),
left_open AS (
    SELECT r.account_id, r.instrument_id, r.seq, r.price,
           CASE WHEN r.quantity < 0 THEN r.quantity + coalesce(u.used, 0)
                ELSE r.quantity - coalesce(u.used, 0) END AS remaining
    FROM restated r LEFT JOIN used u USING (account_id, instrument_id, seq)
)
SELECT o.account_id, o.instrument_id, o.seq, CASE WHEN o.remaining > 0 THEN 'long' ELSE 'short' END AS side,
       l.ts, o.remaining::BIGINT AS remaining_quantity, o.price
FROM left_open o JOIN ledger l USING (account_id, instrument_id, seq)
WHERE o.remaining <> 0
