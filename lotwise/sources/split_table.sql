-- The known split table, five columns and the id, duplicates kept.
SELECT split_id, symbol, isin, report_date, numerator, denominator FROM split_list
