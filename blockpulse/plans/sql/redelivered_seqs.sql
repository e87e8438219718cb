-- Seq values delivered more than once, with their number of copies.
SELECT seq, any_value(account_id) AS account_id, count(*) AS copies
FROM account_txns GROUP BY seq HAVING count(*) >= 2
