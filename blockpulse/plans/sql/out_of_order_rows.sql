-- Rows earlier than the latest time among rows with a smaller seq.
WITH d AS (
    SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq
), m AS (
    SELECT seq, account_id, ts,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_ts_before
    FROM d
)
SELECT seq, account_id, ts, max_ts_before, (epoch_us(max_ts_before) - epoch_us(ts)) / 1000000.0 AS lag_seconds
FROM m WHERE ts < max_ts_before
