-- Trades restated for later splits. Each applicable split with N <> M dated after the
-- trade's date, in step order: quantity * N / M, price * M / N rounded half-even to 6
-- places (kept as whole millionths), ratio * N / M. A step that leaves a fraction of a
-- share fails the row, and histories with a failed row are left out.
WITH ledger AS ({ledger}),
applicable AS ({applicable}),
per_history AS (
    SELECT account_id, instrument_id,
           list(struct_pack(d := report_date, n := numerator::HUGEINT, m := denominator::HUGEINT) ORDER BY step) AS splits
    FROM applicable GROUP BY ALL
),
restated AS (
    SELECT l.account_id, l.instrument_id, l.seq,
           list_reduce(
               coalesce(list_filter(p.splits, lambda s: s.d > l.ts::DATE AND s.n <> s.m), []),
               lambda acc, s: CASE
                   WHEN acc.failed OR (acc.q * s.n) % s.m <> 0
                   THEN {'q': acc.q, 'p': acc.p, 'num': acc.num, 'den': acc.den, 'failed': true}
                   ELSE {'q': acc.q * s.n // s.m,
                         'p': (acc.p * s.m) // s.n
                              + CASE WHEN 2 * ((acc.p * s.m) % s.n) > s.n
                                       OR (2 * ((acc.p * s.m) % s.n) = s.n AND ((acc.p * s.m) // s.n) % 2 <> 0)
                                     THEN 1 ELSE 0 END,
                         'num': acc.num * s.n, 'den': acc.den * s.m, 'failed': false}
               END,
               {'q': l.quantity::HUGEINT, 'p': (l.price * 1000000)::HUGEINT, 'num': 1::HUGEINT, 'den': 1::HUGEINT, 'failed': false}
           ) AS r
    FROM ledger l LEFT JOIN per_history p USING (account_id, instrument_id)
),
kept AS (
    SELECT * FROM restated
    WHERE (account_id, instrument_id) NOT IN (SELECT account_id, instrument_id FROM restated WHERE r.failed)
),
scaled AS (
    -- The ratio rounded half-up to 18 places, as a whole number of 1e-18 units.
    SELECT account_id, instrument_id, seq, r.q AS q, r.p AS p,
           (r.num * 2000000000000000000 + r.den) // (2 * r.den) AS ratio_units
    FROM kept
)
SELECT account_id, instrument_id, seq,
       q::BIGINT AS quantity,
       ((p // 1000000)::VARCHAR || '.' || lpad((p % 1000000)::VARCHAR, 6, '0'))::DECIMAL(18,6) AS price,
       ((ratio_units // 1000000000000000000)::VARCHAR || '.'
        || lpad((ratio_units % 1000000000000000000)::VARCHAR, 18, '0'))::DECIMAL(38,18) AS split_ratio
FROM scaled
