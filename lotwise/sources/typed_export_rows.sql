-- Export rows typed: trade time from date and minute text, amounts as decimals rounded
-- half-even to 6 places.
SELECT row_id, account_id, file_id, line_no,
       CASE WHEN regexp_full_match(trade_date || ' ' || trade_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
            THEN try_strptime(trade_date || ' ' || trade_time, '%d-%m-%Y %H:%M') END AS ts,
       product, isin, quantity,
       round_even(TRY_CAST(trim(price) AS DECIMAL(38,18)), 6)::DECIMAL(18,6) AS price,
       price_currency,
       round_even(TRY_CAST(trim(fee) AS DECIMAL(38,18)), 6)::DECIMAL(18,6) AS fee,
       fee_currency, order_id
FROM deg_rows
