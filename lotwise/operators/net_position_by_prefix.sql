-- Net signed share count per account over names starting with the default prefix.
SELECT account_id, sum(quantity)::BIGINT AS quantity
FROM ({ledger}) AS ledger
WHERE starts_with(instrument_name, 'GARLUM')
GROUP BY account_id
