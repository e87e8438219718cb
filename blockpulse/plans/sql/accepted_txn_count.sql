SELECT count(*) AS txn_count FROM txns
