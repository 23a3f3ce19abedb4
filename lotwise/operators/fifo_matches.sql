-- FIFO lot matching replayed row by row per history over the restated ledger. A buy first
-- covers open shorts, oldest first, and the rest becomes a lot. A sale takes from lots
-- bought strictly before it, oldest first, each match the smaller remaining quantity;
-- the unfilled rest becomes a short. Matches of a sale are numbered from 1 in order of
-- creation, covers after the sale's lot matches.
WITH RECURSIVE
ledger AS ({ledger}),
adjusted AS (
    SELECT r.account_id, r.instrument_id, r.seq, r.quantity::BIGINT AS quantity, l.ts
    FROM ({restated}) AS r JOIN ledger AS l USING (account_id, instrument_id, seq)
),
walk(account_id, instrument_id, seq, lots, shorts, out) AS (
    SELECT DISTINCT account_id, instrument_id, 0::BIGINT,
           []::STRUCT(seq BIGINT, ts TIMESTAMP, rem BIGINT)[],
           []::STRUCT(seq BIGINT, rem BIGINT, n INTEGER)[],
           []::STRUCT(sale_seq BIGINT, match_no INTEGER, buy_seq BIGINT, quantity BIGINT, is_short_cover BOOLEAN)[]
    FROM adjusted
    UNION ALL
    SELECT account_id, instrument_id, seq,
           CASE WHEN quantity < 0
                THEN list_filter(
                         list_transform(lots, lambda x, i: struct_pack(seq := x.seq, ts := x.ts, rem := (x.rem - takes[i])::BIGINT)),
                         lambda x: x.rem > 0)
                ELSE list_concat(lots,
                         CASE WHEN quantity - covered > 0
                              THEN [struct_pack(seq := seq, ts := ts, rem := (quantity - covered)::BIGINT)]
                              ELSE [] END)
           END,
           CASE WHEN quantity < 0
                THEN list_concat(shorts,
                         CASE WHEN -quantity - taken > 0
                              THEN [struct_pack(seq := seq, rem := (-quantity - taken)::BIGINT,
                                                n := len(list_filter(takes, lambda t: t > 0))::INTEGER)]
                              ELSE [] END)
                ELSE list_filter(
                         list_transform(shorts, lambda s, j: struct_pack(
                             seq := s.seq, rem := (s.rem - covers[j])::BIGINT,
                             n := (s.n + CASE WHEN covers[j] > 0 THEN 1 ELSE 0 END)::INTEGER)),
                         lambda s: s.rem > 0)
           END,
           CASE WHEN quantity < 0
                THEN list_transform(
                         list_filter(list_transform(lots, lambda x, i: struct_pack(buy_seq := x.seq, q := takes[i])), lambda m: m.q > 0),
                         lambda m, k: struct_pack(sale_seq := seq, match_no := k::INTEGER, buy_seq := m.buy_seq,
                                                  quantity := m.q::BIGINT, is_short_cover := false))
                ELSE list_transform(
                         list_filter(list_transform(shorts, lambda s, j: struct_pack(sale_seq := s.seq, n := s.n, q := covers[j])), lambda m: m.q > 0),
                         lambda m: struct_pack(sale_seq := m.sale_seq, match_no := (m.n + 1)::INTEGER, buy_seq := seq,
                                               quantity := m.q::BIGINT, is_short_cover := true))
           END
    FROM (
        SELECT w.account_id, w.instrument_id, a.seq, a.quantity, a.ts, w.lots, w.shorts,
               -- Quantity each open lot gives to this sale (zeros for a buy).
               list_transform(w.lots, lambda x, i: CASE
                   WHEN a.quantity < 0 AND x.ts < a.ts
                   THEN least(x.rem, greatest(0, -a.quantity - coalesce(list_sum(list_transform(w.lots[1:i - 1],
                            lambda y: CASE WHEN y.ts < a.ts THEN y.rem ELSE 0 END)), 0)))
                   ELSE 0 END) AS takes,
               -- Quantity this buy gives to each open short (zeros for a sale).
               list_transform(w.shorts, lambda s, j: CASE
                   WHEN a.quantity >= 0
                   THEN least(s.rem, greatest(0, a.quantity - coalesce(list_sum(list_transform(w.shorts[1:j - 1], lambda z: z.rem)), 0)))
                   ELSE 0 END) AS covers,
               coalesce(list_sum(list_transform(w.lots, lambda x, i: CASE
                   WHEN a.quantity < 0 AND x.ts < a.ts
                   THEN least(x.rem, greatest(0, -a.quantity - coalesce(list_sum(list_transform(w.lots[1:i - 1],
                            lambda y: CASE WHEN y.ts < a.ts THEN y.rem ELSE 0 END)), 0)))
                   ELSE 0 END)), 0) AS taken,
               coalesce(list_sum(list_transform(w.shorts, lambda s, j: CASE
                   WHEN a.quantity >= 0
                   THEN least(s.rem, greatest(0, a.quantity - coalesce(list_sum(list_transform(w.shorts[1:j - 1], lambda z: z.rem)), 0)))
                   ELSE 0 END)), 0) AS covered
        FROM walk AS w
        JOIN adjusted AS a ON a.account_id = w.account_id AND a.instrument_id = w.instrument_id AND a.seq = w.seq + 1
    ) AS step
)
SELECT account_id, instrument_id, m.sale_seq, m.match_no, m.buy_seq, m.quantity, m.is_short_cover
FROM (SELECT account_id, instrument_id, unnest(out) AS m FROM walk)
