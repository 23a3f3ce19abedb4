-- Per account and prefix (every capital letter A to Z), the instrument of the first
-- ledger row in export order whose name starts with the prefix; found false when none.
WITH ledger AS ({ledger}),
prefixes AS (SELECT chr(c::INTEGER) AS prefix FROM range(65, 91) AS t(c)),
accounts AS (SELECT DISTINCT account_id FROM ledger),
wanted AS (SELECT a.account_id, p.prefix FROM accounts a JOIN prefixes p ON true),
hits AS (
    SELECT l.account_id, p.prefix, arg_min(l.instrument_id, (l.file_id, l.line_no)) AS instrument_id
    FROM ledger l JOIN prefixes p ON starts_with(l.instrument_name, p.prefix)
    GROUP BY ALL
)
SELECT w.account_id, w.prefix, h.instrument_id, h.instrument_id IS NOT NULL AS found
FROM wanted w LEFT JOIN hits h ON h.account_id = w.account_id AND h.prefix = w.prefix
