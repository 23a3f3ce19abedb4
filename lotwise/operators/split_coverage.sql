-- Histories of an instrument with expected splits that start before the expected date
-- (as dates) while fewer applicable splits than expected are on file.
WITH ledger AS ({ledger}),
applicable AS ({applicable}),
firsts AS (SELECT account_id, instrument_id, min(ts) AS first_ts FROM ledger GROUP BY ALL),
applied AS (SELECT account_id, instrument_id, count(*)::INTEGER AS applied FROM applicable GROUP BY ALL)
SELECT f.account_id, f.instrument_id, f.first_ts, coalesce(a.applied, 0)::INTEGER AS applied, e.min_splits
FROM firsts f
JOIN split_expectations e ON e.isin = f.instrument_id AND f.first_ts::DATE < e.history_before
LEFT JOIN applied a ON a.account_id = f.account_id AND a.instrument_id = f.instrument_id
WHERE coalesce(a.applied, 0) < e.min_splits
