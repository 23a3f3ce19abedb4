-- Display name (first row in export order) and number of distinct names per history.
SELECT account_id, instrument_id,
       arg_min(instrument_name, (file_id, line_no)) AS instrument_name,
       count(DISTINCT instrument_name) AS names
FROM ({ledger}) AS ledger
GROUP BY account_id, instrument_id
