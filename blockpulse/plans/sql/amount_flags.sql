-- Small (< 1.00) and large (> 500.00) marks per row; null stays null, NaN is neither.
SELECT account_id, seq, amount,
       CASE WHEN amount IS NULL THEN NULL ELSE (NOT isnan(amount) AND amount < 1.0) END AS is_small,
       CASE WHEN amount IS NULL THEN NULL ELSE (NOT isnan(amount) AND amount > 500.0) END AS is_large
FROM account_txns
