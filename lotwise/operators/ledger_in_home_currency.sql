-- Each ledger row's price and fee at the rate of its currency and year.
WITH rates AS (SELECT currency, year, min(rate) AS rate FROM fx_yearly GROUP BY currency, year)
SELECT l.account_id, l.instrument_id, l.seq,
       p.rate AS price_rate, f.rate AS fee_rate,
       ((l.price * l.multiplier)::DECIMAL(24,6) * p.rate)::DECIMAL(38,10) AS price_home,
       (l.fee::DECIMAL(24,6) * f.rate)::DECIMAL(38,10) AS fee_home
FROM ({ledger}) AS l
LEFT JOIN rates p ON p.currency = l.currency AND p.year = year(l.ts)
LEFT JOIN rates f ON f.currency = l.fee_currency AND f.year = year(l.ts)
