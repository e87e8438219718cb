, legs AS (
    SELECT translate(from_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address, hash, received_at FROM txns
    UNION ALL
    SELECT translate(to_address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), hash, received_at FROM txns
)
SELECT address, min(received_at) AS first_seen, count(DISTINCT hash) AS txn_count FROM legs GROUP BY address
