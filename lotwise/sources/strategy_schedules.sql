-- Year-to-strategy schedule per account (tax year 2024, default strategy fifo). An account
-- with files uses the newest; its JSON object must map integer-like keys to strings, else
-- the account gets no rows. Accounts of either broker without a file get 2023 and 2024 fifo.
WITH latest AS (
    SELECT account_id, arg_max(content, file_id) AS content FROM strategy_files GROUP BY account_id
), readable AS (
    SELECT account_id, content::JSON AS j FROM latest
    WHERE json_valid(content) AND json_type(content::JSON) = 'OBJECT'
), entries AS (
    SELECT account_id, j, unnest(json_keys(j)) AS k FROM readable
), typed AS (
    SELECT account_id, k, json_type(j, '$."' || k || '"') AS t, j ->> ('$."' || k || '"') AS v FROM entries
), bad AS (
    SELECT DISTINCT account_id FROM typed
    WHERE TRY_CAST(k AS INTEGER) IS NULL OR trim(k) <> k OR t IS DISTINCT FROM 'VARCHAR'
), accounts AS (
    SELECT account_id FROM deg_rows UNION SELECT account_id FROM ibkr_lines
), without_file AS (
    SELECT account_id FROM accounts WHERE account_id NOT IN (SELECT account_id FROM strategy_files)
)
SELECT account_id, k::INTEGER AS year, v AS strategy FROM typed
WHERE account_id NOT IN (SELECT account_id FROM bad)
UNION ALL
SELECT account_id, 2023 AS year, 'fifo' AS strategy FROM without_file
UNION ALL
SELECT account_id, 2024 AS year, 'fifo' AS strategy FROM without_file
