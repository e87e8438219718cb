-- Sessions per account, split by more than 30 minutes without a transaction.
WITH d AS (
    SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq
), s AS (
    SELECT *, epoch_us(ts) AS us, lag(epoch_us(ts)) OVER (PARTITION BY account_id ORDER BY epoch_us(ts), seq) AS prev_us
    FROM d
), m AS (
    SELECT *, sum(CASE WHEN prev_us IS NULL OR us - prev_us > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY account_id ORDER BY us, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM s
)
SELECT account_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS txn_count,
       coalesce(sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)), 0.0) AS total_amount,
       max(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS max_amount
FROM m GROUP BY account_id, sid
