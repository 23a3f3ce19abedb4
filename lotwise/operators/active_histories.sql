-- Histories with a trade in 2024: the number of such rows and the first trade time.
SELECT account_id, instrument_id,
       count(*) FILTER (WHERE year(ts) = 2024) AS trades,
       min(ts) AS first_ts
FROM ({ledger}) AS ledger
GROUP BY account_id, instrument_id
HAVING count(*) FILTER (WHERE year(ts) = 2024) > 0
