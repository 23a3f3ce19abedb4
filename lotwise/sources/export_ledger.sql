-- The trade ledger of the exports: kept, not transferred, readable rows; ISIN as the
-- instrument, fee negated (0 when missing), seq by time, file and line.
WITH typed AS (
    SELECT row_id, account_id, file_id, line_no, product, isin, quantity, price_currency, fee_currency, order_id,
           trade_date, fee AS fee_text,
           CASE WHEN regexp_full_match(trade_date || ' ' || trade_time, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
                THEN try_strptime(trade_date || ' ' || trade_time, '%d-%m-%Y %H:%M') END AS ts,
           round_even(TRY_CAST(trim(price) AS DECIMAL(38,18)), 6)::DECIMAL(18,6) AS price,
           round_even(TRY_CAST(trim(fee) AS DECIMAL(38,18)), 6)::DECIMAL(18,6) AS fee
    FROM deg_rows
), kept AS (
    SELECT * FROM typed
    WHERE trade_date IS NOT NULL AND NOT (order_id IS NULL AND fee_text IS NULL)
      AND NOT EXISTS (
          SELECT 1 FROM skip_rules r
          WHERE typed.order_id IS NULL AND year(typed.ts) = r.tax_year AND starts_with(typed.product, r.name_prefix))
      AND ts IS NOT NULL AND isin IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
)
SELECT account_id, isin AS instrument_id,
       row_number() OVER (PARTITION BY account_id, isin ORDER BY ts, file_id, line_no) AS seq,
       row_id, product AS instrument_name, ts, quantity, price, price_currency AS currency,
       coalesce(-fee, 0)::DECIMAL(18,6) AS fee, coalesce(fee_currency, 'EUR') AS fee_currency, 1 AS multiplier,
       file_id, line_no
FROM kept
