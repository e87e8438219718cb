, rc AS (
    SELECT translate(to_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
           count(DISTINCT hash) AS txn_count
    FROM txns GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, address ASC) AS INTEGER) AS rank, address, txn_count
FROM rc ORDER BY txn_count DESC, address ASC LIMIT 100
