-- Every export row with the reason it is not a trade: no date, or a split bookkeeping
-- row with neither order id nor fee.
SELECT row_id,
       reason IS NULL AS kept,
       reason
FROM (
    SELECT row_id,
           CASE WHEN trade_date IS NULL THEN 'no_date'
                WHEN order_id IS NULL AND fee IS NULL THEN 'split_bookkeeping'
           END AS reason
    FROM deg_rows
)
