-- Alerts when only the small transaction's own one-minute timer cancels the pair.
WITH d AS (
    SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq
), p AS (
    SELECT *, epoch_us(ts) AS us,
           lag(amount) OVER w AS prev_amount, lag(epoch_us(ts)) OVER w AS prev_us
    FROM d WINDOW w AS (PARTITION BY account_id ORDER BY epoch_us(ts), seq)
)
SELECT account_id, seq, ts, amount FROM p
WHERE prev_amount < 1.0 AND NOT isnan(prev_amount)
  AND amount > 500.0 AND NOT isnan(amount)
  AND us < prev_us + 60000000
