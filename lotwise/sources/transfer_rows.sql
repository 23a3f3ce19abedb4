-- Kept export rows removed as transfers: no order id, a rule's year, a rule's name prefix.
WITH typed AS (
    SELECT row_id, product, order_id,
           CASE WHEN regexp_full_match(trade_date || ' ' || trade_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
                THEN try_strptime(trade_date || ' ' || trade_time, '%d-%m-%Y %H:%M') END AS ts
    FROM deg_rows
    WHERE trade_date IS NOT NULL AND NOT (order_id IS NULL AND fee IS NULL)
)
SELECT t.row_id, min(r.rule_id) AS rule_id
FROM typed t
JOIN skip_rules r ON year(t.ts) = r.tax_year AND starts_with(t.product, r.name_prefix)
WHERE t.order_id IS NULL AND t.ts IS NOT NULL
GROUP BY t.row_id
