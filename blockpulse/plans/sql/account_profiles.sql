, d AS (
    SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq
), pa AS (SELECT account_id, count(*) AS n FROM alerts GROUP BY account_id)
SELECT d.account_id, count(*) AS txn_count,
       count(*) FILTER (WHERE amount < 1.0 AND NOT isnan(amount)) AS small_count,
       count(*) FILTER (WHERE amount > 500.0 AND NOT isnan(amount)) AS large_count,
       count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS unreadable_count,
       coalesce(sum(amount) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)), 0.0) AS total_amount,
       min(ts) AS first_ts, max(ts) AS last_ts, CAST(coalesce(any_value(pa.n), 0) AS BIGINT) AS alerts
FROM d LEFT JOIN pa USING (account_id) GROUP BY d.account_id
