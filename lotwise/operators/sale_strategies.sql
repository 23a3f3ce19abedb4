-- Each sale's strategy from its account's schedule: FIFO before the first scheduled year;
-- after the last year, in a gap, with no schedule or an unknown name it is an error.
WITH schedule AS ({schedule}),
bounds AS (SELECT account_id, min(year) AS first_year, max(year) AS last_year FROM schedule GROUP BY account_id),
sales AS (SELECT account_id, instrument_id, seq, year(ts) AS y FROM ({ledger}) AS ledger WHERE quantity < 0),
joined AS (
    SELECT s.account_id, s.instrument_id, s.seq, s.y, b.first_year, b.last_year, c.strategy AS scheduled
    FROM sales s
    LEFT JOIN bounds b ON b.account_id = s.account_id
    LEFT JOIN schedule c ON c.account_id = s.account_id AND c.year = s.y
), flagged AS (
    SELECT *, coalesce(y < first_year, false) AS before,
           first_year IS NULL OR y > last_year
           OR (NOT coalesce(y < first_year, false)
               AND (scheduled IS NULL OR scheduled NOT IN ('fifo', 'lifo', 'max_cost', 'min_cost', 'micol'))) AS failed
    FROM joined
)
SELECT account_id, instrument_id, seq,
       CASE WHEN before THEN 'fifo' WHEN NOT failed THEN scheduled END AS strategy,
       before AS is_default,
       failed AS error
FROM flagged
