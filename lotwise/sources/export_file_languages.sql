-- One row per export file: header language ('mixed' when rows disagree), smallest
-- account, row count and line range.
SELECT file_id,
       min(account_id) AS account_id,
       CASE WHEN count(DISTINCT lang) > 1 THEN 'mixed' ELSE min(lang) END AS lang,
       count(*) AS data_rows,
       min(line_no) AS first_line,
       max(line_no) AS last_line
FROM deg_rows
GROUP BY file_id
