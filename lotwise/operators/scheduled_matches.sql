-- Lot matching with each sale's own scheduled strategy, replayed row by row per history
-- over the restated ledger; histories with a sale whose strategy fails are left out. A
-- buy first covers open shorts, oldest first, and the rest becomes a lot. A sale picks
-- lots bought strictly before it one at a time: FIFO the oldest, LIFO the newest, and the
-- price-tier strategies walk from the newest to older lots, switching when a tier holds.
-- Each match takes the smaller remaining quantity; the unfilled rest becomes a short.
-- A match carries the sale's strategy (for a cover, the short sale's).
WITH RECURSIVE
ledger AS ({ledger}),
resolved AS ({resolved}),
adjusted AS (
    SELECT r.account_id, r.instrument_id, r.seq, r.quantity::BIGINT AS quantity, l.ts, r.price, s.strategy
    FROM ({restated}) AS r JOIN ledger AS l USING (account_id, instrument_id, seq)
    LEFT JOIN resolved AS s USING (account_id, instrument_id, seq)
    WHERE (r.account_id, r.instrument_id) NOT IN (SELECT account_id, instrument_id FROM resolved WHERE error)
),
walk(account_id, instrument_id, seq, lots, shorts, out) AS (
    SELECT DISTINCT account_id, instrument_id, 0::BIGINT,
           []::STRUCT(seq BIGINT, ts TIMESTAMP, price DECIMAL(18,6), rem BIGINT)[],
           []::STRUCT(seq BIGINT, rem BIGINT, n INTEGER, strategy VARCHAR)[],
           []::STRUCT(sale_seq BIGINT, match_no INTEGER, buy_seq BIGINT, quantity BIGINT, is_short_cover BOOLEAN, strategy VARCHAR)[]
    FROM adjusted
    UNION ALL
    SELECT account_id, instrument_id, seq,
           CASE WHEN quantity < 0
                THEN list_filter(
                         list_transform(lots, lambda x, i: struct_pack(seq := x.seq, ts := x.ts, price := x.price, rem := (x.rem - takes[i])::BIGINT)),
                         lambda x: x.rem > 0)
                ELSE list_concat(lots,
                         CASE WHEN quantity - covered > 0
                              THEN [struct_pack(seq := seq, ts := ts, price := price, rem := (quantity - covered)::BIGINT)]
                              ELSE [] END)
           END,
           CASE WHEN quantity < 0
                THEN list_concat(shorts,
                         CASE WHEN -quantity - taken > 0
                              THEN [struct_pack(seq := seq, rem := (-quantity - taken)::BIGINT,
                                                n := len(list_filter(takes, lambda t: t > 0))::INTEGER, strategy := strategy)]
                              ELSE [] END)
                ELSE list_filter(
                         list_transform(shorts, lambda s, j: struct_pack(
                             seq := s.seq, rem := (s.rem - covers[j])::BIGINT,
                             n := (s.n + CASE WHEN covers[j] > 0 THEN 1 ELSE 0 END)::INTEGER, strategy := s.strategy)),
                         lambda s: s.rem > 0)
           END,
           CASE WHEN quantity < 0
                THEN list_transform(picks, lambda m, k: struct_pack(sale_seq := seq, match_no := k::INTEGER,
                                                  buy_seq := lots[m.idx].seq, quantity := m.q::BIGINT, is_short_cover := false,
                                                  strategy := strategy))
                ELSE list_transform(
                         list_filter(list_transform(shorts, lambda s, j: struct_pack(sale_seq := s.seq, n := s.n, q := covers[j],
                                                                                     strategy := s.strategy)), lambda m: m.q > 0),
                         lambda m: struct_pack(sale_seq := m.sale_seq, match_no := (m.n + 1)::INTEGER, buy_seq := seq,
                                               quantity := m.q::BIGINT, is_short_cover := true, strategy := m.strategy))
           END
    FROM (
        SELECT account_id, instrument_id, seq, quantity, ts, price, strategy, lots, shorts, covers, covered, picks,
               list_transform(lots, lambda x, i: coalesce(list_sum(list_transform(
                   list_filter(picks, lambda p: p.idx = i), lambda p: p.q)), 0)) AS takes,
               coalesce(list_sum(list_transform(picks, lambda p: p.q)), 0) AS taken
        FROM (
        SELECT *,
               -- The sale's picks in order: (lot index, quantity).
               CASE WHEN quantity < 0 THEN list_reduce(
                   range(len(eligible) + 1),
                   lambda st, r: CASE WHEN st.need = 0 OR len(st.avail) = 0 THEN st ELSE struct_pack(
                       avail := list_filter(st.avail, lambda x: x.idx <> ({choose}).idx),
                       need := st.need - least(st.need, ({choose}).rem),
                       picks := list_append(st.picks, struct_pack(idx := ({choose}).idx, q := least(st.need, ({choose}).rem)))
                   ) END,
                   struct_pack(avail := eligible, need := -quantity, picks := []::STRUCT(idx BIGINT, q BIGINT)[])
               ).picks ELSE []::STRUCT(idx BIGINT, q BIGINT)[] END AS picks
        FROM (
        SELECT w.account_id, w.instrument_id, a.seq, a.quantity, a.ts, a.price, a.strategy, w.lots, w.shorts,
               list_filter(
                   list_transform(w.lots, lambda x, i: struct_pack(idx := i::BIGINT, ts := x.ts, price := x.price, rem := x.rem)),
                   lambda x: a.quantity < 0 AND x.ts < a.ts AND x.rem > 0) AS eligible,
               -- Quantity this buy gives to each open short (zeros for a sale).
               list_transform(w.shorts, lambda s, j: CASE
                   WHEN a.quantity >= 0
                   THEN least(s.rem, greatest(0, a.quantity - coalesce(list_sum(list_transform(w.shorts[1:j - 1], lambda z: z.rem)), 0)))
                   ELSE 0 END) AS covers,
               coalesce(list_sum(list_transform(w.shorts, lambda s, j: CASE
                   WHEN a.quantity >= 0
                   THEN least(s.rem, greatest(0, a.quantity - coalesce(list_sum(list_transform(w.shorts[1:j - 1], lambda z: z.rem)), 0)))
                   ELSE 0 END)), 0) AS covered
        FROM walk AS w
        JOIN adjusted AS a ON a.account_id = w.account_id AND a.instrument_id = w.instrument_id AND a.seq = w.seq + 1
        ) AS joined
        ) AS picked
    ) AS step
)
SELECT account_id, instrument_id, m.sale_seq, m.match_no, m.buy_seq, m.quantity, m.is_short_cover, m.strategy
FROM (SELECT account_id, instrument_id, unnest(out) AS m FROM walk)
