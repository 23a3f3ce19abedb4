-- Per history, the splits of its ISIN dated after its first trade, one per date
-- (smallest id), numbered by date.
WITH firsts AS (
    SELECT account_id, instrument_id, min(ts) AS first_ts FROM ({ledger}) AS ledger GROUP BY ALL
), one_per_date AS (
    SELECT isin, report_date, min(split_id) AS split_id FROM split_list GROUP BY ALL
)
SELECT f.account_id, f.instrument_id,
       row_number() OVER (PARTITION BY f.account_id, f.instrument_id ORDER BY o.report_date)::INTEGER AS step,
       s.split_id, s.report_date, s.numerator, s.denominator
FROM firsts f
JOIN one_per_date o ON o.isin = f.instrument_id AND o.report_date::TIMESTAMP > f.first_ts
JOIN split_list s ON s.split_id = o.split_id
