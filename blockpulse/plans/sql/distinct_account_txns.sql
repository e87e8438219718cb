-- One row per seq (rows sharing a seq are exact copies).
SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq
