-- Alerts of the fraud rule (any pending timer cancels the pair), over distinct seq.
WITH d AS (
    SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq
), s AS (
    SELECT *, epoch_us(ts) AS us,
           min(epoch_us(ts)) OVER (PARTITION BY account_id ORDER BY epoch_us(ts)
                                   RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) + 60000000 AS expiry
    FROM d
), p AS (
    SELECT *, lag(amount) OVER w AS prev_amount, lag(expiry) OVER w AS prev_expiry
    FROM s WINDOW w AS (PARTITION BY account_id ORDER BY us, seq)
)
SELECT account_id, seq, ts, amount FROM p
WHERE prev_amount < 1.0 AND NOT isnan(prev_amount)
  AND amount > 500.0 AND NOT isnan(amount)
  AND us < prev_expiry
