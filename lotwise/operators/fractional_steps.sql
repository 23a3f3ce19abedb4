-- Ledger rows that a split step would leave with a fraction of a share: the first such
-- step (applicable step number) and the quantity before it, restated by earlier steps.
WITH ledger AS ({ledger}),
applicable AS ({applicable}),
per_history AS (
    SELECT account_id, instrument_id,
           list(struct_pack(step := step, d := report_date, n := numerator::HUGEINT, m := denominator::HUGEINT) ORDER BY step) AS splits
    FROM applicable GROUP BY ALL
),
checked AS (
    SELECT l.account_id, l.instrument_id, l.seq,
           list_reduce(
               coalesce(list_filter(p.splits, lambda s: s.d > l.ts::DATE AND s.n <> s.m), []),
               lambda acc, s: CASE
                   WHEN acc.fail_step IS NOT NULL THEN acc
                   WHEN (acc.q * s.n) % s.m <> 0 THEN {'q': acc.q, 'fail_step': s.step::INTEGER, 'q_before': acc.q}
                   ELSE {'q': acc.q * s.n // s.m, 'fail_step': NULL::INTEGER, 'q_before': NULL::HUGEINT}
               END,
               {'q': l.quantity::HUGEINT, 'fail_step': NULL::INTEGER, 'q_before': NULL::HUGEINT}
           ) AS r
    FROM ledger l JOIN per_history p USING (account_id, instrument_id)
)
SELECT account_id, instrument_id, seq, r.fail_step AS step, r.q_before::BIGINT AS quantity_before
FROM checked
WHERE r.fail_step IS NOT NULL
