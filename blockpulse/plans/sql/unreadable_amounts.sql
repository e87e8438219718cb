-- Distinct rows whose amount is null or NaN, with the reason.
WITH d AS (SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq)
SELECT seq, account_id, ts, CASE WHEN amount IS NULL THEN 'null_amount' ELSE 'nan_amount' END AS reason
FROM d WHERE amount IS NULL OR isnan(amount)
