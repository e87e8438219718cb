-- Per distinct seq: does it set the small-amount flag, when the flag lapses, and the previous row.
WITH d AS (
    SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq
), s AS (SELECT *, epoch_us(ts) AS us FROM d)
SELECT seq, account_id, ts,
       coalesce(amount < 1.0 AND NOT isnan(amount), false) AS flag_set,
       min(ts) OVER (PARTITION BY account_id ORDER BY us RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
         + INTERVAL 60 SECOND AS expires_at,
       lag(seq) OVER (PARTITION BY account_id ORDER BY us, seq) AS prev_seq
FROM s
